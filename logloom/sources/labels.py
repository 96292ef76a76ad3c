"""Label files: one whole number per line, aligned with a feature file by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.numbering import number_lines

# Optional sign and digits; surrounding spaces are ignored, as in a cast to int.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, label`` for every line under ``path`` (files in name order).

    A line that is not a whole number within the int range fails the query
    instead of turning into a null label.
    """
    text = F.trim(F.col("line"))
    value = text.try_cast("int")
    label = F.when(text.rlike(WHOLE_NUMBER_PATTERN) & value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("label line "), F.col("line_no").cast("string"),
                               F.lit(" is not a whole number: "), F.col("line"))).cast("int"))
    return number_lines(spark, path).select("line_no", label.alias("label"))
