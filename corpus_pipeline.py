"""Prepares the documents table for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; ``run`` writes every stage's result as Parquet and reads it back, so a
lost executor costs a task and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import decontamination, language_id, mixing, near_dedup, secrets
from logloom.session import scratch_path
from logloom.sources.tables import load

STAGES = [
    ("language ID", language_id.keep_identified),
    ("near-duplicates", near_dedup.keep_first_copies),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("secret scan", secrets.mask_live_secrets),
    ("source mix", mixing.mix_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
