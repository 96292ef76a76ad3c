"""Readers: Parquet tables, text logs, CSV dimensions, dictionaries and streams."""
