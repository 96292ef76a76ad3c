"""Line-oriented text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of every text file under ``path``.

    Only a line feed ends a line, so a carriage return before it stays part
    of the line, as in logs written on Windows.
    """
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file_name`` (its path below ``path``) and ``content`` (the whole text)."""
    from pyspark.sql import functions as F

    folder = path.rstrip("/").split(":", 1)[-1].lstrip("/")
    below = F.substring_index(F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")), f"{folder}/", -1)
    return (
        # wholetext must go to text() itself: its own default would override a reader option.
        spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
        .select(below.alias("file_name"), F.col("value").alias("content"))
    )
