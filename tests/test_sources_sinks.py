"""Landed-file sources and file sinks on small files the tests write themselves."""

import datetime as dt
import os
from driftline.session import new_work_dir
from driftline.sources import landed


def test_spool_csv_reads_each_file_once_and_archives(spark):
    base = new_work_dir(spark, "test_spool")
    spool, archive = f"{base}/in", f"{base}/archive"
    os.makedirs(spool)
    for i, rows in enumerate([["1,a", "2,b"], ["3,c"], ["4,d"]]):
        with open(f"{spool}/2041{i}_ontime.csv", "w") as f:
            f.write("n,s\n" + "\n".join(rows) + "\n")
    with open(f"{spool}/notes.txt", "w") as f:
        f.write("not a csv\n")
    stream = landed.read_spool_csv(spark, spool, "n int, s string", archive, max_files_per_trigger=1)
    q = stream.writeStream.format("memory").queryName("spool_rows").trigger(availableNow=True).option(
        "checkpointLocation", f"{base}/chk").start()
    q.awaitTermination()
    got = sorted((r.n, r.s, r.file_name) for r in spark.table("spool_rows").collect())
    assert got == [(1, "a", "20410_ontime.csv"), (2, "b", "20410_ontime.csv"), (3, "c", "20411_ontime.csv"),
                   (4, "d", "20412_ontime.csv")]
    # A file is archived once the batch after the one that read it commits; the newest stays.
    archived = sorted(f for _, _, fs in os.walk(archive) for f in fs)
    assert len(archived) == 2 and "notes.txt" in os.listdir(spool)
    assert set(os.listdir(spool)) | set(archived) == {"notes.txt", "20410_ontime.csv", "20411_ontime.csv", "20412_ontime.csv"}


def test_whole_files_keyed_by_name(spark):
    base = new_work_dir(spark, "test_whole")
    os.makedirs(base)
    with open(f"{base}/a.bin", "wb") as f:
        f.write(b"\x00\x01\x02")
    rows = landed.read_whole_files(spark, base).collect()
    assert [(r.key, bytes(r.value)) for r in rows] == [("a.bin", b"\x00\x01\x02")]


def test_avro_round_trip(spark):
    path = new_work_dir(spark, "test_avro")
    df = spark.createDataFrame([(1, "x", None), (2, None, 2.5)], "id long, s string, d double")
    landed.write_avro(df, path)
    assert sorted(tuple(r) for r in landed.read_avro(spark, path).collect()) == sorted(tuple(r) for r in df.collect())
