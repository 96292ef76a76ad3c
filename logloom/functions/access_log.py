"""Field extraction from combined-format access-log lines.

Lines look like
``client - - [dd/MMM/yyyy:HH:mm:ss Z] "METHOD path PROTOCOL" status bytes "referrer" "agent"``
but real logs carry junk, cut lines and missing fields, so every extractor
returns a defined value for any text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the first space; no match (no space at all) yields ''.
CLIENT_PATTERN = r"^([^ ]*) "
# A quote, a space, a three-digit status, a space, the byte count, a space and a quote.
BYTES_PATTERN = r'" \d{3} (\d+) "'
# A space and a quote opening a field that starts with `word/`, running to a
# quote that ends the line (one trailing carriage return allowed).
BROWSER_PATTERN = r'(?s) "(\w+)/.*"\r?\z'


def client(line: Column) -> Column:
    return F.regexp_extract(line, CLIENT_PATTERN, 1)


def response_bytes(line: Column) -> Column:
    digits = F.regexp_extract(line, BYTES_PATTERN, 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def browser_token(line: Column) -> Column:
    return F.regexp_extract(line, BROWSER_PATTERN, 1)
