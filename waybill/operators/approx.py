"""Approximate reports: delivery-time quantiles, distinct senders and the busiest hubs.

Each is a single aggregation with mergeable partial state, so the shuffle carries sketches
rather than rows and no group is ever gathered in one task:

* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``); an accuracy of
  10,000 bounds the rank error by n / 10,000, well inside one percent of n;
* distinct senders use HyperLogLog++ (``approx_count_distinct``) with a 1% relative standard
  deviation, so five standard deviations stay within 5%;
* the busiest hubs are counted exactly with map-side partial aggregation (a hub's count is a
  single number per task), then the top ten are taken with a distributed top-k; exact counts
  trivially meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.shipments import delivered_hours

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def delivery_time_quantiles_approx(shipments: DataFrame) -> DataFrame:
    d = delivered_hours(shipments)
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = d.groupBy("zone_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
    return agg.select("zone_id", "deliveries", F.col("_q")[0].alias("p50_hours"),
                      F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


def daily_active_senders_approx(shipments: DataFrame) -> DataFrame:
    s = shipments.select("created_at", "customer_id").where(
        F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
    return (s.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("active_senders")))


def hub_heavy_hitters_approx(updates: DataFrame, k: int = 10) -> DataFrame:
    counts = (updates.select("location").where(F.col("location").isNotNull())
              .groupBy("location").agg(F.count(F.lit(1)).alias("_n")))
    top = counts.orderBy(F.col("_n").desc(), F.col("location").asc()).limit(k)
    return top.select("location", F.col("_n").cast("double").alias("estimated_events"))
