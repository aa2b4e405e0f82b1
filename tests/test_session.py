"""Shipping the package to the Python workers."""

import os
import subprocess
import sys
import tempfile

CODE = """
from pyspark.sql import SparkSession
from driftline.session import ship_package
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", "file://{folder}").getOrCreate()
ship_package(spark)
print("shipped", [f.rsplit("/", 1)[-1] for f in spark.sparkContext.listFiles])
"""


def test_package_ships_when_the_work_folder_is_an_address():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = CODE.format(folder=tempfile.mkdtemp())
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": repo})
    assert "driftline.zip" in done.stdout, done.stderr[-2000:]
