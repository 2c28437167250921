"""Demand for the service: which price quotes led to bookings, and how many parcels to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.pricing import invalid_quote
from waybill.plans.sizing import broadcast_if_small

#: Days of history over which a zone's daily mean may be taken: whole weeks, the first preferred.
WINDOWS = (28, 91, 364)
#: How many spans before the forecast are predicted as a trial.
TRIALS = 4


def quote_conversion(requests: DataFrame, zones: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every priced quote of a known account with the shipments it led to.

    A shipment is credited to its sender's latest quote for the same zone that is not later than
    the booking, so to one at most. Quotes delivered twice count once; quotes without bookings
    stay, with 0 shipments. Shipments without a sender, a zone or a booking time are credited to
    none.

    The latest quote is looked for within a day first, and otherwise taken from the latest day
    before that has one, so an account of any size is spread over as many tasks as it has days.
    """
    priced = requests.where(F.col("actor_id").isNotNull() & ~invalid_quote())
    known = broadcast_if_small(zones.select(F.col("id").alias("zone_id")))
    quotes = priced.join(known, "zone_id", "left_semi").dropDuplicates(["seq"]).select(
        "seq", "received_at", "actor_id", "zone_id")

    bookings = shipments.where(
        "customer_id is not null and zone_id is not null and created_at is not null").select(
        F.col("customer_id").alias("actor_id"), "zone_id", F.col("created_at").alias("at"),
        "id", "weight")
    events = quotes.select("actor_id", "zone_id", F.col("received_at").alias("at"), "seq").unionByName(
        bookings, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    day = ["actor_id", "zone_id", "day"]
    before = Window.partitionBy("actor_id", "zone_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = events.groupBy(*day).agg(
        F.max(F.when(F.col("seq").isNotNull(), F.struct("at", "seq"))).alias("latest")).select(
        *day, F.last("latest", ignorenulls=True).over(before).getField("seq").alias("carried"))
    so_far = Window.partitionBy(*day).orderBy("at", F.col("seq").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = events.join(carried, day).withColumn(
        "quote", F.coalesce(F.last("seq", ignorenulls=True).over(so_far), "carried")).where(
        "id is not null and quote is not null")
    won = credited.groupBy("quote").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("booked"),
        F.min(F.struct("at", "id")).alias("first"))
    return quotes.join(won, F.col("seq") == F.col("quote"), "left").select(
        *quotes.columns, F.coalesce("n", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("booked", F.lit(0)).cast("decimal(20,2)").alias("booked_weight"),
        F.col("first.id").alias("first_shipment_id"),
        (F.expr("timestampdiff(MICROSECOND, received_at, first.at)") / 3.6e9).alias(
            "hours_to_booking"))


def zone_volume_forecast(shipments: DataFrame, zones: DataFrame, from_day: dt.date,
                         days: int = 31) -> DataFrame:
    """``zone_id, day, predicted_shipments`` for every zone and each of ``days`` days from
    ``from_day`` on, learned from shipments booked before that day only.

    A forecast is the zone's mean per day over some stretch of history, with or without the share
    that all zones together book on that weekday. Which stretch, and whether weekdays matter, is
    learned: each choice predicts the last spans of ``days`` days before ``from_day`` from what
    came before them, and the one with the least squared error is used. A zone without shipments
    is expected to have none.
    """
    counts = shipments.where(F.col("created_at") < F.lit(from_day).cast("timestamp_ntz")).join(
        broadcast_if_small(zones.select(F.col("id").alias("zone_id"))), "zone_id", "left_semi"
    ).groupBy("zone_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    first = counts.agg(F.min("day")).first()[0] or from_day
    starts = [from_day - dt.timedelta(days=days * i) for i in range(TRIALS + 1)]
    starts = [s for s in starts if s == from_day or s > first]
    origin = F.explode(F.array(*map(F.lit, starts))).alias("origin")

    past = counts.select("*", origin).where("day < origin")
    age, history = F.datediff("origin", "day"), F.datediff("origin", F.lit(first))
    means = past.groupBy("zone_id", "origin").agg(*(
        (F.sum(F.when(age <= w, F.col("n")).otherwise(0)) / F.least(F.lit(w), F.first(history)))
        .alias(f"mean_{w}") for w in WINDOWS))
    weekdays = past.where(age <= WINDOWS[-1]).groupBy(
        "origin", F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n"))
    weekdays = weekdays.select("origin", "weekday", (7 * F.col("n") / F.sum("n").over(
        Window.partitionBy("origin"))).alias("share"))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    grid = zones.select(F.col("id").alias("zone_id"), origin).select("*", ahead.alias("ahead"))
    grid = grid.select("zone_id", "origin", F.date_add("origin", F.col("ahead")).alias("day"))
    grid = grid.withColumn("weekday", F.weekday("day")).join(
        means, ["zone_id", "origin"], "left").join(
        F.broadcast(weekdays), ["origin", "weekday"], "left")
    choices = {}
    for w in WINDOWS:
        mean = F.coalesce(f"mean_{w}", F.lit(0.0))
        choices[f"{w}"] = mean
        choices[f"{w} by weekday"] = mean * F.coalesce("share", F.lit(0.0))
    trials = grid.where(F.col("origin") < F.lit(from_day)).join(counts, ["zone_id", "day"], "left")
    errors = trials.agg(*(F.sum((c - F.coalesce("n", F.lit(0))) ** 2).alias(name)
                          for name, c in choices.items())).first().asDict()
    best = min(choices, key=lambda name: errors[name] or 0.0)
    return grid.where(F.col("origin") == F.lit(from_day)).select(
        "zone_id", "day", choices[best].alias("predicted_shipments"))
