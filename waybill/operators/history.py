"""Reports over time: parcels by status and day, legs between places, late parcels, returning
senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.ordering import wall_clock
from waybill.plans.numbering import number_rows_within
from waybill.plans.sizing import broadcast_if_small, restrict_to

#: Statuses, exactly so written, in which nothing more is expected of a parcel.
CLOSED = ["delivered", "returned", "cancelled"]


def _micros(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def daily_parcel_status(updates: DataFrame) -> DataFrame:
    """``day, status, parcels``: how many parcels stood in each status at the end of each day.

    A parcel counts from its first update on, every day, in the status of its latest update so
    far. Only the days on which a parcel's status changes are looked at: each adds one to a status
    and takes one from the status before. Running sums over these changes, and a calendar that
    carries them over days without any, give the counts; no row per parcel and day is ever made.
    """
    seen = updates.where("shipment_id is not null and timestamp is not null")
    last = seen.groupBy("shipment_id", F.to_date("timestamp").alias("day")).agg(
        F.max(F.struct("timestamp", "id", "status")).getField("status").alias("status"))
    # a parcel has one row per day here, however often it was scanned
    parcel = Window.partitionBy("shipment_id").orderBy("day")
    moves = last.withColumn("left", F.lag("status").over(parcel)).where(
        F.col("left").isNull() | (F.col("left") != F.col("status")))
    changes = moves.select("day", F.explode(F.array_compact(F.array(
        F.struct(F.col("status"), F.lit(1).alias("by")),
        F.when(F.col("left").isNotNull(), F.struct(F.col("left").alias("status"),
                                                   F.lit(-1).alias("by")))))).alias("c")).groupBy(
        "day", "c.status").agg(F.sum("c.by").alias("by"))
    status = Window.partitionBy("status").orderBy("day")
    end = seen.agg(F.to_date(F.max("timestamp")).alias("end"))
    spans = changes.withColumn("parcels", F.sum("by").over(status)).withColumn(
        "next", F.lead("day").over(status)).join(F.broadcast(end)).where("parcels > 0")
    return spans.select(
        F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "end"))).alias("day"),
        "status", "parcels")


def leg_times(updates: DataFrame) -> DataFrame:
    """``from_location, to_location, legs, mean_hours, median_hours, max_hours`` for every pair of
    places that some parcel went between without being seen elsewhere.

    A leg lasts from the last scan at one place to the first at the next. The median is the value
    at position ceil(n/2), found by numbering the legs of a pair across tasks.
    """
    parcel = Window.partitionBy("shipment_id").orderBy("timestamp", "id")
    scans = updates.where("shipment_id is not null and location is not null"
                          " and timestamp is not null").select(
        "id", "location", "timestamp", F.lead("location").over(parcel).alias("to_location"),
        F.lead("timestamp").over(parcel).alias("arrived"))
    legs = scans.where("location <> to_location").select(
        "id", F.col("location").alias("from_location"), "to_location",
        _micros("timestamp", "arrived").alias("micros"))
    pair = ["from_location", "to_location"]
    placed = number_rows_within(legs, pair, [F.col("micros"), F.col("id")], "place")
    hours = F.col("micros") / 3.6e9
    sizes = placed.groupBy(*pair).agg(F.count(F.lit(1)).alias("legs"), F.avg(hours).alias("mean_hours"),
                                      F.max(hours).alias("max_hours"))
    return placed.join(broadcast_if_small(sizes), pair).where("place = (legs + 1) div 2").select(
        *pair, "legs", "mean_hours", hours.alias("median_hours"), "max_hours")


def overdue_shipments(shipments: DataFrame, updates: DataFrame, now) -> DataFrame:
    """Parcels past their promised date that have neither arrived nor been closed: how late they are
    and where they were last seen, as of ``now``."""
    due = shipments.where((F.col("estimated_delivery_date") < wall_clock(now))
                          & F.col("actual_delivery_date").isNull()
                          & ~F.coalesce(F.col("status").isin(CLOSED), F.lit(False))).select(
        "id", "tracking_number", "status", "customer_id", "driver_id", "estimated_delivery_date")
    sightings = updates.where((F.col("location") != "") & (F.col("timestamp") <= wall_clock(now)))
    last = restrict_to(sightings, "shipment_id", due, "id").groupBy("shipment_id").agg(
        F.max(F.struct("timestamp", "id", "location")).alias("seen"))
    late = _micros("estimated_delivery_date", "now") / 3.6e9
    return due.withColumn("now", wall_clock(now)).join(
        last, F.col("id") == F.col("shipment_id"), "left").select(
        *due.columns, late.alias("hours_overdue"), F.col("seen.location").alias("last_location"),
        F.col("seen.timestamp").alias("last_seen"))


def sender_retention(shipments: DataFrame) -> DataFrame:
    """``cohort, month, accounts, active, share``: of the accounts that first shipped in the month
    ``cohort``, how many shipped in each month from then on."""
    used = shipments.where("customer_id is not null and created_at is not null").select(
        "customer_id", F.to_date(F.trunc("created_at", "month")).alias("month"))
    # at most one entry per calendar month, however much an account ships
    senders = used.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = senders.select(F.array_min("months").alias("cohort"), F.explode("months").alias(
        "month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    last = active.agg(F.max("month").alias("last"))
    grid = active.where("cohort = month").select("cohort", F.col("active").alias("accounts")).join(
        F.broadcast(last)).select("cohort", "accounts", F.explode(F.expr(
            "sequence(cohort, last, interval 1 month)")).alias("month"))
    counted = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", "accounts", counted.cast("long").alias("active"),
        (counted / F.col("accounts")).alias("share"))
