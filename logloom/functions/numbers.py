"""Lenient number parsing for exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation, optional sign (surrounding spaces are trimmed first).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_double(text: Column) -> Column:
    """Text to double: decimals and ``Infinity``/``-Infinity`` parse; anything else
    (NaN, empty, missing, unreadable) becomes 0.0."""
    t = F.trim(text)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def lenient_double_sql(text: str) -> str:
    """``lenient_double`` as Spark SQL text over the SQL expression ``text``.

    Building many such columns through the Column API costs one call into the
    JVM per operator; one SQL string per array costs one.
    """
    t = f"trim({text})"
    pattern = DECIMAL_PATTERN.replace("\\", "\\\\")
    return (f"CASE WHEN {t} RLIKE '{pattern}' THEN CAST({t} AS DOUBLE) "
            f"WHEN {t} IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) ELSE 0.0D END")

