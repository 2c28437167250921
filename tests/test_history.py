"""Parcels by day and legs between places, against counts by hand over a few made-up scans."""

from __future__ import annotations

import datetime as dt

from waybill.operators.history import daily_parcel_status, leg_times

SCHEMA = "id long, shipment_id long, status string, location string, timestamp timestamp_ntz"


def scans(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, hour)

    return spark.createDataFrame([
        (1, 7, "pending", "A", at(1, 8)), (2, 7, "moving", "A", at(1, 9)),
        (3, 7, "moving", "A", at(1, 9)),  # scanned twice
        (4, 7, "moving", "B", at(1, 12)), (5, 7, "done", "A", at(4, 0)),
        (6, 8, "pending", "A", at(3, 1)), (7, 8, "moving", "B", at(3, 2)),
        (8, 8, "pending", "B", at(3, 2)), (9, None, "lost", "B", at(9, 0)),
        (10, 8, "lost", None, None), (11, 8, "moving", "A", at(3, 12)),
        (12, 8, "pending", "B", at(3, 12))], SCHEMA)


def test_days_without_scans_keep_the_last_status(spark):
    got = {(r["day"].day, r["status"]): r["parcels"] for r in daily_parcel_status(
        scans(spark)).collect()}
    assert got == {(1, "moving"): 1, (2, "moving"): 1, (3, "moving"): 1, (3, "pending"): 1,
                   (4, "done"): 1, (4, "pending"): 1}


def test_legs_start_at_the_last_scan_before_the_move(spark):
    got = {(r["from_location"], r["to_location"]): tuple(r)[2:] for r in leg_times(
        scans(spark)).collect()}
    assert got == {("A", "B"): (3, 4 / 3, 1.0, 3.0), ("B", "A"): (2, 35.0, 10.0, 60.0)}


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert daily_parcel_status(none).count() == leg_times(none).count() == 0
