"""Incident fields: stable ids, UTC time text and the published message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_text(epoch_seconds: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC for whole epoch seconds, whatever the session zone."""
    days = F.floor(epoch_seconds / F.lit(86400)).cast("int")
    secs = epoch_seconds - days.cast("long") * 86400
    date = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(date, F.lit("T"), two(F.floor(secs / 3600)), F.lit(":"),
                    two(F.floor((secs % 3600) / 60)), F.lit(":"), two(secs % 60))


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) derived from the parts.

    The same parts always give the same id, so reruns and stream replays
    produce identical incidents instead of fresh random ids.
    """
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def incident_message(incident_id: Column, timestamp: Column, ip: Column, incident_type: Column,
                     fact_value: Column, threshold_value: Column, period: Column) -> Column:
    """``Incident(uuid=..., timestamp=..., ...)``: the text sent to the alert sinks.

    Doubles use Spark's string form, the shortest text that reads back to the
    same value (``30.0``, ``1.0E7``); the period is a plain integer.
    """
    return F.concat(
        F.lit("Incident(uuid="), incident_id,
        F.lit(", timestamp="), timestamp,
        F.lit(", ip="), ip,
        F.lit(", incidentType="), incident_type,
        F.lit(", factValue="), fact_value.cast("double").cast("string"),
        F.lit(", thresholdValue="), threshold_value.cast("double").cast("string"),
        F.lit(", period="), period.cast("long").cast("string"),
        F.lit(")"),
    )
