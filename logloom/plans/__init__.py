"""Query plans per domain. Each public query function takes
``(spark, tables_dir, **parameters)`` and returns a lazy DataFrame; the
DataFrame-level building blocks beside them can be reused on any input."""
