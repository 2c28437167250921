"""Tariffs and shipment pricing.

A shipment is *priced* when its ``zone_id`` names a zone; its value is ``weight x price_per_kg``
at the zone's **current** rate, an exact ``decimal(21,4)`` product, so changing a tariff reprices
history. Shipments with a null or dangling zone are left out of every priced figure. Zones are a
small dimension (dozens of rows) and are broadcast after a size check; shipments, the fact table,
are never shuffled for pricing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R
from waybill.plans.numbering import number_rows
from waybill.plans.sizing import broadcast_if_small


def priced_shipments(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """Shipments whose zone exists, with ``price_per_kg`` and ``value`` = weight x rate."""
    z = zones.select(F.col("id").alias("_zid"), F.col("price_per_kg"))
    joined = shipments.join(broadcast_if_small(z), shipments["zone_id"] == F.col("_zid"), "inner")
    return joined.drop("_zid").withColumn("value", F.col("weight") * F.col("price_per_kg"))


def revenue_stats(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: total revenue at current tariffs and the average order value.

    Every status and every customer counts, profile or not. Both figures are 0 on empty input.
    """
    priced = priced_shipments(shipments.select("weight", "zone_id"), zones)
    agg = priced.agg(F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(31,4)")).alias("total_revenue"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
         .otherwise(F.lit(0.0)).alias("average_order_value"))


def zones_list(zones: DataFrame) -> DataFrame:
    """The public tariff list, by name in binary UTF-8 order, then id; active or not."""
    cols = zones.select("id", "name", "price_per_kg", "created_at", "updated_at")
    numbered = number_rows(cols, [F.col("name").asc(), F.col("id").asc()], "position", 1)
    return numbered.select(F.col("position").cast("int"), "id", "name", "price_per_kg",
                           "created_at", "updated_at")


def invalid_quote() -> Column:
    """Whether a quote request lacks a zone or a weight above 0."""
    return (F.col("zone_id").isNull() | (F.col("zone_id") == 0)
            | F.col("weight").isNull() | ~(F.col("weight") > 0))


def quote_batch(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Price quote requests: validate, find the zone by id, multiply in double, unrounded.

    One output row per input row (a retried request is priced again). ``invalid`` when the zone
    id is null or 0 or the weight is null or not above 0; ``not_found`` when no zone has the id.
    """
    z = zones.select(F.col("id").alias("_zid"), F.col("name").alias("_zname"),
                     F.col("price_per_kg").cast("double").alias("_rate"))
    joined = requests.join(broadcast_if_small(z), requests["zone_id"] == F.col("_zid"), "left")
    outcome = (F.when(invalid_quote(), "invalid").when(F.col("_zid").isNull(), "not_found")
               .otherwise("ok"))
    ok = outcome == "ok"
    return joined.select(
        "seq", outcome.alias("outcome"), "weight", "zone_id",
        F.when(ok, F.col("_zname")).alias("zone_name"),
        F.when(ok, F.col("_rate")).alias("price_per_kg"),
        F.when(ok, F.col("weight") * F.col("_rate")).alias("total_price"))


def zone_usage(zones: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments and weight per zone, plus zone ids that shipments name but no zone has."""
    used = (shipments.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("weight").alias("_w")))
    z = zones.select(F.col("id").alias("_zid"), F.col("name").alias("zone_name"))
    joined = z.join(used, z["_zid"] == used["zone_id"], "full_outer")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("_zid"), F.col("zone_id")).alias("zone_id"),
        "zone_name",
        n.alias("shipment_count"),
        F.coalesce(F.col("_w"), F.lit(0)).cast("decimal(20,2)").alias("total_weight"),
        (n > 0).alias("in_use"))


def cost_reconciliation(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """Shipments whose stored estimated cost differs from weight x the current zone rate."""
    priced = priced_shipments(
        shipments.select("id", "zone_id", "weight", "estimated_cost"), zones)
    tariff = F.col("value")
    return (priced.where(~F.col("estimated_cost").eqNullSafe(tariff))
            .select("id", "zone_id", "weight", "estimated_cost", "price_per_kg",
                    tariff.alias("tariff_cost"),
                    (F.col("estimated_cost") - tariff).alias("difference")))


def zone_revenue_monthly(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue at current tariffs and shipment count per zone id and month of booking."""
    priced = priced_shipments(
        shipments.select("zone_id", "weight", "created_at")
        .where(F.col("created_at").isNotNull()), zones)
    return (priced.groupBy("zone_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipment_count"), F.sum("value").alias("revenue")))


def zone_request_fields(reqs: DataFrame) -> DataFrame:
    """Body checks shared by zone creation and update: (``body_outcome``, name, price)."""
    f, k = F.col("fields"), F.col("kinds")
    price_kind = k["price_per_kg"]
    bad_json = (f.isNull() | (price_kind == "string"))
    invalid = (R.blank_text(f, "name") | (k["name"] != "string")
               | ~F.coalesce(price_kind == "number", F.lit(False))
               | R.not_positive(f, "price_per_kg"))
    rounded = R.round_money(f["price_per_kg"])
    return reqs.withColumn(
        "body_outcome",
        F.when(bad_json, "invalid_json").when(invalid, "invalid")
         .when(rounded.isNull(), "constraint")).withColumn(
        "req_name", f["name"]).withColumn("req_price", rounded)
