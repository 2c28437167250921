"""Broadcast a join side only when its size is proven small.

A broadcast copies the side to every executor, so it must not grow with the data. The check is
a bounded count (``limit(max_rows + 1)``) that stops reading as soon as the bound is exceeded;
above it the side is left to an ordinary shuffle join, which AQE may still turn into a
broadcast at run time from real shuffle statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table under this many rows is broadcast (zones hold dozens).
DEFAULT_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if fits(df, max_rows) else df


# A batch of keys under this many rows and bytes is broadcast when restricting a large table to it.
DEFAULT_MAX_KEYS = 2_000_000
MAX_KEY_BYTES = 32 << 20


def restrict_to(big: DataFrame, big_key: str, keys: DataFrame, key: str,
                max_rows: int = DEFAULT_MAX_KEYS) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` is among the distinct non-null ``keys[key]``.

    A request batch usually names few keys of a large table; with the keys broadcast (after a
    size check) the large table is scanned with a hash lookup and never shuffled. Above the
    bound it is an ordinary shuffle semi-join.
    """
    wanted = keys.select(F.col(key).alias("_wanted")).where(
        F.col("_wanted").isNotNull()).distinct()
    count, size = wanted.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.col("_wanted").cast("string")))).first()
    if count <= max_rows and (size or 0) <= MAX_KEY_BYTES:
        wanted = F.broadcast(wanted)
    return big.join(wanted, big[big_key] == wanted["_wanted"], "left_semi")
