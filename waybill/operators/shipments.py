"""Shipment lists, nested shipment records, tracking timelines and shipment reports.

``tracking_updates`` is the largest table, an append-only event log. Per-parcel results either
aggregate it once per shipment (with map-side partial aggregation) or semi-join it to the
requested shipments first, so a lookup of a few parcels never shuffles the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.ordering import newest_first
from waybill.functions.tracking import screen_tracking_number
from waybill.plans.numbering import number_rows, number_rows_within
from waybill.plans.sizing import broadcast_if_small, restrict_to

VISIBLE_COLUMNS = ["id", "tracking_number", "origin", "destination", "weight", "zone_id", "status",
                   "customer_id", "driver_id", "created_at", "updated_at"]
EVENT_FIELDS = ["id", "status", "location", "timestamp", "created_at"]


def visible_to(shipments: DataFrame, role: str | None, user_id: int | None) -> DataFrame:
    """The shipments an account may list: all for an admin, assigned ones for a driver, else own
    ones. Any role other than admin and driver, unknown ones included, is treated as a client."""
    s = shipments.select(*VISIBLE_COLUMNS)
    if role == "admin":
        return s
    owner = "driver_id" if role == "driver" else "customer_id"
    return s.where(F.col(owner) == F.lit(user_id).cast("bigint"))


def shipments_visible(shipments: DataFrame, role: str | None, user_id: int | None) -> DataFrame:
    """What an account may list, numbered newest first (null times first), then by larger id."""
    numbered = number_rows(visible_to(shipments, role, user_id), newest_first(), "position")
    return numbered.select("position", *VISIBLE_COLUMNS)


def driver_shipments(shipments: DataFrame, driver_ids: DataFrame) -> DataFrame:
    """Shipments assigned to each requested driver id (column ``driver_id``), newest first.

    An id with no shipments, unknown or not a driver, gives no rows.
    """
    ids = driver_ids.select(F.col("driver_id").cast("bigint"))
    s = restrict_to(shipments.select("driver_id", "id", "tracking_number", "origin",
                                     "destination", "status", "created_at"),
                    "driver_id", ids, "driver_id")
    numbered = number_rows_within(s, ["driver_id"], newest_first(), "position")
    return numbered.select("driver_id", "id", "tracking_number", "origin", "destination",
                           "status", "created_at", F.col("position").cast("int"))


def _timeline_item(fields: list[str]) -> Column:
    # sort key for a descending sort: null timestamps first, then newest, then larger id
    return F.struct(F.col("timestamp").isNull().alias("_k0"), F.col("timestamp").alias("_k1"),
                    F.col("id").alias("_k2"), F.struct(*fields).alias("v"))


def timelines(updates: DataFrame, fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """One row per shipment id: its events newest first (null timestamps first, then id)."""
    u = updates.where(F.col("shipment_id").isNotNull())
    return (u.groupBy("shipment_id")
            .agg(F.sort_array(F.collect_list(_timeline_item(fields)), asc=False).alias("_items"))
            .select("shipment_id",
                    F.transform("_items", lambda x: x["v"]).alias("tracking_updates")))


def shipment_detail(shipments: DataFrame, updates: DataFrame, zones: DataFrame,
                    ids: DataFrame | None = None) -> DataFrame:
    """One nested record per shipment: main fields, its zone and its whole timeline.

    ``ids`` (column ``shipment_id``) restricts the records; the event log is then semi-joined
    to those ids before any shuffle.
    """
    s = shipments.select(F.col("id").alias("shipment_id"), "tracking_number", "status",
                         "customer_id", "driver_id", "weight", "created_at", "zone_id")
    u = updates.select("shipment_id", *EVENT_FIELDS)
    if ids is not None:
        wanted = ids.select(F.col("shipment_id").cast("bigint"))
        s = restrict_to(s, "shipment_id", wanted, "shipment_id")
        u = restrict_to(u, "shipment_id", wanted, "shipment_id")
    lines = timelines(u)
    z = zones.select(F.col("id").alias("_zid"),
                     F.struct("id", "name", "price_per_kg").alias("zone"))
    empty = F.array().cast(lines.schema["tracking_updates"].dataType)
    out = (s.join(lines, "shipment_id", "left")
           .join(broadcast_if_small(z), F.col("zone_id") == F.col("_zid"), "left"))
    return out.select("shipment_id", "tracking_number", "status", "customer_id", "driver_id",
                      "weight", "created_at", "zone",
                      F.coalesce(F.col("tracking_updates"), empty).alias("tracking_updates"))


def track_shipments(lookups: DataFrame, shipments: DataFrame, updates: DataFrame,
                    zones: DataFrame) -> DataFrame:
    """Answer public lookups (``seq``, ``tracking_number``): found, not_found or invalid."""
    screened = lookups.select("seq", "tracking_number",
                              screen_tracking_number(F.col("tracking_number")).alias("_ok"))
    s = restrict_to(shipments.select("id", "tracking_number"), "tracking_number",
                    screened.where("_ok"), "tracking_number").select(
        F.col("id").alias("_sid"), F.col("tracking_number").alias("_tn"))
    matched = (screened.where("_ok")
               .join(s, F.col("tracking_number") == F.col("_tn"), "inner")
               .groupBy("seq").agg(F.min("_sid").alias("shipment_id"))).checkpoint()
    detail = shipment_detail(shipments, updates, zones,
                             ids=matched.select("shipment_id").distinct())
    d = detail.select(F.col("shipment_id").alias("_did"), "status", "zone", "tracking_updates")
    out = (screened.join(matched, "seq", "left")
           .join(d, F.col("shipment_id") == F.col("_did"), "left"))
    outcome = (F.when(~F.col("_ok"), "invalid")
               .when(F.col("shipment_id").isNull(), "not_found").otherwise("found"))
    return out.select("seq", "tracking_number", outcome.alias("outcome"), "shipment_id",
                      "status", "zone", "tracking_updates")


def tracking_history(updates: DataFrame, shipment_ids: DataFrame) -> DataFrame:
    """The events of the requested shipments, numbered per shipment newest first."""
    ids = shipment_ids.select(F.col("shipment_id").cast("bigint"))
    u = restrict_to(updates.select("id", "shipment_id", "status", "location", "timestamp",
                                   "created_at"), "shipment_id", ids, "shipment_id")
    numbered = number_rows_within(u, ["shipment_id"], [F.col("timestamp").desc_nulls_first(),
                                                       F.col("id").desc()], "position")
    return numbered.select("id", "shipment_id", "status", "location", "timestamp", "created_at",
                           F.col("position").cast("int"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per shipment id: its latest event (timestamp desc, nulls first, then larger id) and its
    number of events, in one aggregation with map-side partial results."""
    u = updates.where(F.col("shipment_id").isNotNull())
    latest = F.max(F.struct(
        F.col("timestamp").isNull().alias("_k0"), F.col("timestamp").alias("_k1"),
        F.col("id").alias("_k2"), F.col("status").alias("status"),
        F.col("location").alias("location")))
    agg = u.groupBy("shipment_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("events"))
    return agg.select("shipment_id", F.col("_l._k2").alias("event_id"),
                      F.col("_l.status").alias("status"), F.col("_l.location").alias("location"),
                      F.col("_l._k1").alias("timestamp"), "events")


def shipment_current_status(updates: DataFrame) -> DataFrame:
    return latest_updates(updates.select("id", "shipment_id", "status", "location", "timestamp"))


def status_drift_report(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Shipments whose stored status differs (exactly) from their latest update's status."""
    latest = latest_updates(updates.select("id", "shipment_id", "status", "location",
                                           "timestamp"))
    s = shipments.select("id", F.col("status").alias("stored_status"))
    joined = s.join(latest, s["id"] == latest["shipment_id"], "inner")
    return joined.where(~F.col("stored_status").eqNullSafe(F.col("status"))).select(
        "id", "stored_status", F.col("status").alias("latest_status"),
        F.col("event_id").alias("latest_event_id"), F.col("timestamp").alias("latest_timestamp"))


def tracking_duplicates(updates: DataFrame) -> DataFrame:
    """Groups of events equal in shipment, status, place and time (nulls equal), 2+ rows."""
    keys = ["shipment_id", "status", "location", "timestamp"]
    agg = (updates.select(*keys, "id", "created_at").groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("copies"),
                F.sort_array(F.collect_list("id")).alias("event_ids"),
                F.min("created_at").alias("first_created_at")))
    return agg.where(F.col("copies") >= 2)


def shipment_sensor_summary(updates: DataFrame) -> DataFrame:
    """Temperature and humidity summary per parcel over events carrying a reading."""
    u = updates.select("shipment_id", "temperature", "humidity").where(
        F.col("shipment_id").isNotNull()
        & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull()))
    return u.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"))


def daily_shipment_volume(shipments: DataFrame) -> DataFrame:
    """Shipments and booked weight per day, zone id and exact priority text."""
    s = shipments.select("created_at", "zone_id", "priority", "weight").where(
        F.col("created_at").isNotNull())
    return (s.groupBy(F.to_date("created_at").alias("day"), "zone_id", "priority")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum("weight").cast("decimal(20,2)").alias("total_weight")))


def was_delivered() -> Column:
    """Status exactly 'delivered', both times set, delivery not before pickup."""
    return ((F.col("status") == "delivered") & F.col("pickup_date").isNotNull()
            & F.col("actual_delivery_date").isNotNull()
            & (F.col("actual_delivery_date") >= F.col("pickup_date")))


def hours_to_delivery() -> Column:
    """Hours from pickup to delivery, microsecond-exact, as a double."""
    micros = F.expr("timestampdiff(MICROSECOND, pickup_date, actual_delivery_date)")
    return micros.cast("double") / 3.6e9


def delivered_hours(shipments: DataFrame) -> DataFrame:
    """Delivered shipments with ``hours`` from pickup to delivery."""
    return shipments.where(was_delivered()).select("id", "zone_id",
                                                   hours_to_delivery().alias("hours"))


def delivery_time_by_zone(shipments: DataFrame) -> DataFrame:
    """Count, mean, min, max and exact median (position ceil(n/2)) of delivery hours per zone.

    The median is found without gathering a zone's values into one task: rows are numbered
    within each zone by a distributed ordinal, and the row at position ceil(n/2) is kept.
    """
    d = delivered_hours(shipments)
    stats = d.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"))
    ranked = number_rows_within(d, ["zone_id"], [F.col("hours").asc(), F.col("id").asc()], "_pos")
    sizes = stats.select(F.col("zone_id").alias("_z"), "deliveries")
    med = (ranked.join(broadcast_if_small(sizes), F.col("zone_id").eqNullSafe(F.col("_z")))
           .where(F.col("_pos") == F.ceil(F.col("deliveries") / 2))
           .select(F.col("zone_id").alias("_mz"), F.col("hours").alias("median_hours")))
    out = stats.join(med, stats["zone_id"].eqNullSafe(med["_mz"]), "left")
    return out.select("zone_id", "deliveries", "mean_hours", "min_hours", "median_hours",
                      "max_hours")


def delivery_punctuality(shipments: DataFrame) -> DataFrame:
    """Deliveries per month and zone id by whether they kept the promised date, and the mean delay
    of the late ones. Deliveries without a promised date count as ``unpromised``."""
    due, came = F.col("estimated_delivery_date"), F.col("actual_delivery_date")
    micros = F.expr("timestampdiff(MICROSECOND, estimated_delivery_date, actual_delivery_date)")
    counted = (
        shipments.where((F.col("status") == "delivered") & came.isNotNull())
        .groupBy(F.trunc(came, "month").alias("month"), "zone_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(came <= due).alias("on_time"),
             F.count_if(came > due).alias("late"), F.count_if(due.isNull()).alias("unpromised"),
             F.avg(F.when(came > due, micros.cast("double") / 3.6e9)).alias("mean_delay_hours")))
    share = F.try_divide(F.col("on_time").cast("double"), F.col("on_time") + F.col("late"))
    return counted.select("month", "zone_id", "deliveries", "on_time", "late", "unpromised",
                          share.alias("on_time_share"), "mean_delay_hours")


def payment_status_summary(shipments: DataFrame) -> DataFrame:
    s = shipments.select("payment_status", "payment_method", "estimated_cost", "actual_cost")
    return s.groupBy("payment_status", "payment_method").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("estimated_cost").cast("decimal(20,2)").alias("estimated_total"),
        F.sum("actual_cost").cast("decimal(20,2)").alias("actual_total"))


def driver_scorecard(shipments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per driver user id: shipments assigned and delivered, valid ratings and their mean."""
    s = (shipments.select("driver_id", "status").where(F.col("driver_id").isNotNull())
         .groupBy("driver_id")
         .agg(F.count(F.lit(1)).alias("assigned"),
              F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered")))
    valid = F.col("rating").between(1, 5)
    r = (ratings.select("driver_id", "rating").where(F.col("driver_id").isNotNull())
         .groupBy("driver_id")
         .agg(F.count(F.when(valid, 1)).alias("ratings"),
              F.avg(F.when(valid, F.col("rating").cast("double"))).alias("average_rating")))
    out = s.join(r, "driver_id", "full_outer")
    return out.select("driver_id",
                      F.coalesce("assigned", F.lit(0).cast("bigint")).alias("assigned"),
                      F.coalesce("delivered", F.lit(0).cast("bigint")).alias("delivered"),
                      F.coalesce("ratings", F.lit(0).cast("bigint")).alias("ratings"),
                      "average_rating")
