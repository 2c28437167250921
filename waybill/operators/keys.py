"""Keys: id high-water marks, row counts, dense appends and tracking-number issuing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.tracking import hashed_number, sequential_number_or_fail
from waybill.plans.ids import assign_ids
from waybill.plans.numbering import number_rows
from waybill.plans.sizing import broadcast_if_small

# Rounds of redrawing clashing tracking numbers before a job gives up.
MAX_DRAW_ROUNDS = 12
# Draws up to this many rows are broadcast to the scan of stored numbers.
MAX_BROADCAST_DRAWS = 2_000_000


def id_high_water(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Per table: the largest non-null id, or 1 when the table has none."""
    parts = [tables[n].agg(F.coalesce(F.max("id"), F.lit(1).cast("bigint")).alias("high_water"))
             .select(F.lit(n).alias("table_name"), "high_water") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Row counts per table (repeated rows included), ordered by table name."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(n).alias("table_name"), "record_count") for n in sorted(names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_with_ids(rows: DataFrame, high_water: int, order_by: str = "seq") -> DataFrame:
    """Dense ids above ``high_water`` for distinct ``order_by`` values, in that order."""
    distinct = rows.select(order_by).where(F.col(order_by).isNotNull()).distinct()
    return assign_ids(distinct, [F.col(order_by).asc()], high_water).select(order_by, "id")


def tracking_numbers_sequential(shipments: DataFrame) -> DataFrame:
    """Number every shipment by created_at (nulls last), then id, as GEX plus 8 digits.

    Past 99,999,999 rows the number no longer fits, and the job fails instead of truncating.
    """
    s = shipments.select("id", "created_at")
    numbered = number_rows(s, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], "n")
    return numbered.select("id", "n",
                           sequential_number_or_fail(F.col("n")).alias("tracking_number"))


def tracking_numbers_assign(rows: DataFrame, existing: DataFrame, salt: int = 0,
                            max_rounds: int = MAX_DRAW_ROUNDS) -> DataFrame:
    """Give each row (column ``id``) a fresh ``GEX`` + 8 hex digit number.

    Round r draws ``md5(salt, id, r)``. A draw that equals a stored or already issued number, or
    that another row drew in the same round, is redrawn next round (among rows drawing the same
    number the smallest id keeps it). Only the losers are carried forward; each round's pending
    rows are checkpointed so the lineage stays short. Numbers depend only on the data and salt.
    The stored numbers are scanned once per round against a broadcast of the draws, so a large
    table of stored numbers is never shuffled for a small batch.
    """
    stored = existing.select(F.col("tracking_number").alias("_tn")).where(F.col("_tn").isNotNull())
    pending = rows.select("id").distinct()
    issued: list[DataFrame] = []
    for rnd in range(max_rounds):
        drawn = pending.withColumn("tracking_number",
                                   hashed_number(F.lit(salt), F.col("id"), F.lit(rnd)))
        # look the (few) drawn numbers up in the (many) stored ones: the stored table is only
        # scanned against a broadcast of the draws, never shuffled, when the draws are small
        numbers = drawn.select(F.col("tracking_number").alias("_tn")).distinct()
        clashes = stored.join(broadcast_if_small(numbers, MAX_BROADCAST_DRAWS), "_tn",
                              "left_semi")
        for earlier in issued:
            clashes = clashes.unionByName(
                earlier.select(F.col("tracking_number").alias("_tn")).join(numbers, "_tn",
                                                                          "left_semi"))
        free = drawn.join(clashes, drawn["tracking_number"] == clashes["_tn"], "left_anti")
        first = free.groupBy("tracking_number").agg(F.min("id").alias("id")).checkpoint()
        issued.append(first)
        pending = pending.join(first.select("id"), "id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    else:
        raise RuntimeError(f"tracking numbers still clash after {max_rounds} rounds")
    out = issued[0]
    for piece in issued[1:]:
        out = out.unionByName(piece)
    return out.select("id", "tracking_number")
