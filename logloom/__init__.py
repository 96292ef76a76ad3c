"""logloom: Spark-native analytics for web logs, ad-bid logs, flights and packet traffic.

Every job is a DataFrame plan: readers live in ``logloom.sources``, column
expressions in ``logloom.functions``, reusable multi-stage operators in
``logloom.operators``, per-domain query plans in ``logloom.plans`` and the
Structured Streaming jobs in ``logloom.streaming``.
"""

__all__ = ["session"]
