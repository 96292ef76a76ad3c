"""Access to the Parquet tables the jobs read.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def numbered_folders(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers in folder names ``<word>=<number>`` that match ``pattern``, which may end in ``/_SUCCESS``."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob) or []
    return [int(re.search(r"=(-?\d+)(?:/_SUCCESS)?$", status.getPath().toString())[1]) for status in found]
