"""Results do not depend on the session time zone: all times are wall-clock timestamps."""

from __future__ import annotations

from collections import Counter

from waybill import jobs


def test_reports_ignore_session_time_zone(spark, sf0001):
    names = ["api_traffic_hourly", "daily_shipment_volume", "delivery_time_by_zone",
             "zone_revenue_monthly", "customers_backfill"]
    before = {n: Counter(tuple(r) for r in getattr(jobs, n)(spark, sf0001).collect())
              for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = {n: Counter(tuple(r) for r in getattr(jobs, n)(spark, sf0001).collect())
                 for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
