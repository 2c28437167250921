"""Approximate reports within their stated bounds, and the delivery-time model's quality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from waybill.operators import approx
from waybill.operators.shipments import delivered_hours
from waybill.sources.tables import table_scan


def test_quantiles_within_rank_error(spark, sf001):
    s = table_scan(spark, sf001, "shipments")
    got = {r["zone_id"]: r for r in approx.delivery_time_quantiles_approx(s).collect()}
    values: dict = {}
    for r in delivered_hours(s).collect():
        values.setdefault(r["zone_id"], []).append(r["hours"])
    assert set(got) == set(values)
    for zone, hours in values.items():
        hours.sort()
        n = len(hours)
        assert got[zone]["deliveries"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            pos = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            lo = hours[max(1, pos - slack) - 1]
            hi = hours[min(n, pos + slack) - 1]
            assert lo <= got[zone][col] <= hi, (zone, q)


def test_active_senders_within_five_percent(spark, sf001):
    s = table_scan(spark, sf001, "shipments")
    got = {r["day"]: r["active_senders"] for r in approx.daily_active_senders_approx(s).collect()}
    exact = {r["day"]: r["n"] for r in s.where(F.col("created_at").isNotNull()
                                               & F.col("customer_id").isNotNull())
             .groupBy(F.to_date("created_at").alias("day"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_are_the_busiest_locations(spark, odd):
    u = table_scan(spark, odd, "tracking_updates")
    got = approx.hub_heavy_hitters_approx(u).collect()
    exact = {r["location"]: r["n"] for r in u.where(F.col("location").isNotNull())
             .groupBy("location").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r["estimated_events"] - exact[r["location"]]) <= 0.001 * n_total
        assert exact[r["location"]] >= tenth - 0.002 * n_total
    returned = {r["location"] for r in got}
    assert all(loc in returned for loc, c in exact.items() if c > tenth + 0.002 * n_total)
