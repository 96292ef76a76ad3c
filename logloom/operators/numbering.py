"""Positional line numbers across a set of text files.

``zipWithIndex`` numbers lines by position but needs an RDD of Python rows.
Here each line keeps its file, its split's start offset and a per-partition
sequence id; a small table with one row per split (its line count) gives
every split the number of lines before it, in file-name then offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (0-based across files in name order) and ``line`` for every line under ``path``.

    File scans are deterministic: the same splits land in the same partitions
    in the same order, so the per-split counts and the per-row sequence ids
    agree even though they are computed in two branches of the plan.
    """
    rows = (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    splits = rows.groupBy("file", "block").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", "first_seq", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = rows.join(offsets, ["file", "block"])
    return numbered.select((F.col("offset") + F.col("seq") - F.col("first_seq")).alias("line_no"), "line")
