"""Credited quotes and expected volumes, over made-up quotes and bookings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from waybill import jobs
from waybill.operators.demand import quote_conversion, zone_volume_forecast

ZONES = "id long"
QUOTES = "seq long, received_at timestamp_ntz, actor_id long, zone_id long, weight double"
BOOKINGS = "id long, customer_id long, zone_id long, created_at timestamp_ntz, weight decimal(10,2)"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 11, day, hour)


def test_a_shipment_goes_to_the_latest_quote_before_it(spark):
    quotes = [(1, at(1), 5, 1, 2.0), (2, at(3, 9), 5, 1, 2.0), (3, at(3, 9), 5, 1, 9.0),
              (3, at(3, 9), 5, 1, 9.0), (4, at(3, 9), 5, 2, 1.0), (5, at(2), 5, 1, 0.0),
              (6, at(2), None, 1, 1.0), (7, at(2), 5, 8, 1.0), (8, at(9), 6, 1, 1.0)]
    one = Decimal("1.10")
    bookings = [(10, 5, 1, at(1), one), (11, 5, 1, at(2, 4), one), (12, 5, 1, at(3, 8), one),
                (13, 5, 1, at(3, 9), one), (14, 5, 1, at(20), one), (15, 6, 1, at(8), one),
                (16, 5, None, at(20), one), (17, None, 1, at(20), one), (18, 5, 1, None, one)]
    got = {r["seq"]: tuple(r)[4:] for r in quote_conversion(
        spark.createDataFrame(quotes, QUOTES), spark.createDataFrame([(1,), (2,)], ZONES),
        spark.createDataFrame(bookings, BOOKINGS)).collect()}
    nothing = (0, Decimal("0.00"), None, None)
    assert got == {1: (3, Decimal("3.30"), 10, 0.0), 2: nothing,
                   3: (2, Decimal("2.20"), 13, 0.0), 4: nothing, 8: nothing}


def forecast(spark, bookings, days=14):
    rows = zone_volume_forecast(
        spark.createDataFrame(bookings, BOOKINGS), spark.createDataFrame([(1,), (2,)], ZONES),
        dt.date(2025, 11, 3), days).collect()
    assert len({(r["zone_id"], r["day"]) for r in rows}) == len(rows) == 2 * days
    return {(r["zone_id"], r["day"]): r["predicted_shipments"] for r in rows}


def test_weekdays_are_learned_and_the_future_is_not(spark):
    start = dt.datetime(2025, 6, 2)  # a Monday
    past = [(i, 5, 1, start + dt.timedelta(days=d), None) for d in range(154)
            if (start + dt.timedelta(days=d)).weekday() < 5 for i in range(4)]
    got = forecast(spark, past)
    assert {round(n, 6) for (z, day), n in got.items() if z == 1 and day.weekday() < 5} == {4.0}
    assert {n for (z, day), n in got.items() if z == 2 or day.weekday() >= 5} == {0.0}
    assert got == forecast(spark, past + [(1, 5, 2, at(3), None), (2, 5, 9, at(1), None),
                                          (3, 5, 1, None, None)])


def test_no_history_gives_no_expected_parcels(spark):
    assert set(forecast(spark, []).values()) == {0.0}
    assert forecast(spark, [(1, 5, 1, at(2), None)])[1, dt.date(2025, 11, 3)] == 1.0


@pytest.mark.parametrize("tables", ["sf0001", "sf001"])
def test_forecast_is_as_good_as_the_recent_mean(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = jobs.zone_volume_forecast(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("found", found)
    ours, recent = con.execute(f"""
        WITH s AS (SELECT zone_id, created_at::date AS day FROM '{folder}/shipments.parquet'),
        recent AS (SELECT zone_id, count(*) / 28 AS mean FROM s
                   WHERE day >= DATE '2025-11-03' AND day < DATE '2025-12-01' GROUP BY 1),
        true_counts AS (SELECT zone_id, day, count(*) AS n FROM s GROUP BY 1, 2)
        SELECT avg((predicted_shipments - coalesce(n, 0)) ** 2),
               avg((coalesce(mean, 0) - coalesce(n, 0)) ** 2)
        FROM found LEFT JOIN recent USING (zone_id)
        LEFT JOIN true_counts t ON t.zone_id = found.zone_id AND t.day = found.day::date
        """).fetchone()
    assert ours <= 1.05 * recent
