"""Only tables written by this run are deleted."""

from driftline.operators.materialize import discard, materialize


def test_discard_leaves_other_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    own = materialize(given, "copy")
    discard(given)
    assert given.count() == 3
    files = own.inputFiles()
    assert spark._jvm.org.apache.hadoop.fs.Path(files[0]).getFileSystem(spark._jsc.hadoopConfiguration()).exists(spark._jvm.org.apache.hadoop.fs.Path(files[0]))
    discard(own)
    assert files and not spark._jvm.org.apache.hadoop.fs.Path(files[0]).getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        spark._jvm.org.apache.hadoop.fs.Path(files[0]))
