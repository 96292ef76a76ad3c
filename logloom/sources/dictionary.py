"""Data dictionaries: texts describing the fields of an export.

A dictionary is a series of blocks separated by empty lines. A block starts
with ``N) title: KIND`` (KIND is NUMERIC or CATEGORICAL in any case) and may
list coded levels as tab-indented ``code: label`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.text import read_whole_files

FIELD_TABLE_DDL = "file_name string, field_id int, title string, kind string, levels array<struct<code:int,label:string>>"


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, content`` for every dictionary file under ``path``."""
    return read_whole_files(spark, path)
