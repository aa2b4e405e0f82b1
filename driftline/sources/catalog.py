"""External tables over folders, with partition discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_partitioned_table(spark: SparkSession, name: str, path: str, data_schema: StructType,
                               partition_columns: Sequence[str], fmt: str = "parquet") -> None:
    """Create (or replace) an external table over ``path`` partitioned by ``partition_columns``.

    Partition columns are declared as text, so zero-padded folder names keep their padding.
    """
    data = [f for f in data_schema.fields if f.name not in partition_columns]
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in data] + [f"`{c}` string" for c in partition_columns]
    location = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(cols)}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)}) LOCATION '{location}'"
    )


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Pick up partition folders written since the table was registered (MSCK REPAIR TABLE)."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
