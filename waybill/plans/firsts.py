"""The earliest row per key, found by aggregation rather than by a window.

A window partitioned by a key puts every row of a hot key into one task. Here the candidates
are reduced per key with a mergeable ``min`` (map-side partial aggregation), and the result,
one row per key, is joined back: a size-checked broadcast when it is small, otherwise a
shuffle join that AQE splits when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.plans.sizing import broadcast_if_small


def with_earliest(df: DataFrame, key: str, candidate: Column, order: str = "seq",
                  carry: str | None = None, name: str = "_first") -> DataFrame:
    """Add ``<name>_order`` (and ``<name>_carry``): the smallest ``order`` among candidate rows
    sharing ``key`` (and that row's ``carry`` value); null when the key has no candidate."""
    picked = F.min_by(F.struct(F.col(order).alias("o"),
                               (F.col(carry) if carry else F.lit(None)).alias("c")), F.col(order))
    firsts = (df.where(candidate & F.col(key).isNotNull())
              .groupBy(F.col(key).alias(f"{name}_key")).agg(picked.alias("_p"))
              .select(f"{name}_key", F.col("_p.o").alias(f"{name}_order"),
                      F.col("_p.c").alias(f"{name}_carry")))
    joined = df.join(broadcast_if_small(firsts), df[key] == firsts[f"{name}_key"], "left")
    out = joined.drop(f"{name}_key")
    return out if carry else out.drop(f"{name}_carry")
