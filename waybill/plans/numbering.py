"""Dense, partitioning-independent row numbers over a whole table.

``row_number()`` over a window with no partition moves every row into one task. Instead the
rows are range-partitioned on the full sort key, sorted within each partition, and numbered
locally from ``monotonically_increasing_id`` (whose low 33 bits count rows within a partition).
A small table of per-partition counts, one row per partition, gives each partition its offset.
The numbering depends only on the sort key, which must be a total order (end it with a unique
column), so the result does not depend on how the input was split.

Every input is numbered this way, whatever its size. The range-partitioned rows are checkpointed (to the
session's reliable checkpoint folder) before they are used twice, once for the counts and once
for the numbers. Range bounds come from a sample of the input; evaluating the exchange twice
could sample differently and put a row in different partitions in the two uses, so both must
read the one materialized copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "n",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS))
                .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    # one row per partition: a bounded broadcast
    numbered = ranged.join(F.broadcast(offsets), "_part", "left")
    return numbered.withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1
    ).drop("_part", "_local", "_offset")


def number_rows_within(df: DataFrame, group: list[str], order: list[Column],
                       name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` in ``order`` (a total order per group).

    Unlike a window partitioned by the group, a hot group is spread over several range
    partitions: each partition numbers its rows locally, and a small table with one row per
    (partition, group) supplies the group's count in earlier partitions. Null group keys form
    their own group.
    """
    from waybill.plans.sizing import broadcast_if_small

    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = (df.repartitionByRange(partitions, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS))
                .checkpoint())
    pieces = ranged.groupBy("_part", *group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(
        Window.partitionBy(*group).orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col("_part").alias("_p2"), *[F.col(g).alias(f"_g_{g}") for g in group],
        "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    cond = F.col("_part") == F.col("_p2")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = ranged.join(broadcast_if_small(pieces), cond, "inner")
    return joined.withColumn(
        name, F.col("_before") + F.col("_local") - F.col("_first") + 1
    ).drop("_part", "_local", "_p2", "_first", "_before", *[f"_g_{g}" for g in group])
