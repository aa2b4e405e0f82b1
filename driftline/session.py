"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(app_name: str = "driftline", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume: UTC session time, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory, else a folder
    below the warehouse location; jobs that must write (archives, appends, stream
    checkpoints) place their output below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse location is the session's configured home for managed tables.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_driftline_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, stateful stream functions)
    by adding it to the application as a zipped Python file, once per application.

    The zip is built in a folder of the Spark driver's own; ``addPyFile`` sends it to the executors.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="driftline-package-")) / "driftline.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql"):
                z.write(f, f.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
