"""Tracking-number expressions.

The public lookup accepts a number that starts with ``GEX`` (case-sensitive) and is exactly 11
bytes long in UTF-8; the remaining characters are not checked. Numbers are issued as ``GEX``
plus eight upper-case hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "GEX"
LENGTH_BYTES = 11
# The largest sequence number that fits the eight decimal digits after the prefix.
MAX_SEQUENTIAL = 99_999_999


def screen_tracking_number(number: Column) -> Column:
    """True when the number has the accepted form; false for null."""
    return F.coalesce(number.startswith(PREFIX) & (F.octet_length(number) == LENGTH_BYTES),
                      F.lit(False))


def sequential_number(n: Column) -> Column:
    """``GEX`` plus ``n`` in decimal, zero-padded to eight digits."""
    return F.concat(F.lit(PREFIX), F.lpad(n.cast("string"), 8, "0"))


def sequential_number_or_fail(n: Column) -> Column:
    """:func:`sequential_number`, raising an error past eight digits instead of truncating."""
    return F.when(n > MAX_SEQUENTIAL,
                  F.raise_error(F.lit("more shipments than 8-digit tracking numbers"))
                  ).otherwise(sequential_number(n))


def hashed_number(*parts: Column) -> Column:
    """``GEX`` plus eight upper-case hex digits drawn from an MD5 of the given parts."""
    key = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.concat(F.lit(PREFIX), F.upper(F.substring(F.md5(key), 1, 8)))
