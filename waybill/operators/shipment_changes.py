"""Shipment changes: booking parcels and applying status changes.

A booking and its first tracking event, and a status change and its log entry, are derived
from one accepted set, so the shipment table and the event log can never disagree about which
requests went through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import requests as R
from waybill.operators.keys import tracking_numbers_assign
from waybill.operators.outcomes import ChangeResult, first_failure, rejects, row_with_defaults
from waybill.plans.sizing import restrict_to
from waybill.plans.ids import assign_ids, high_water


@dataclass
class StatusBatch:
    """The decisions of one batch of status changes."""

    outcomes: DataFrame  # seq, shipment_id, ts, outcome (accepted or a reason)
    accepted: DataFrame  # accepted changes, one row per seq
    latest: DataFrame    # per shipment: the accepted change with the greatest (ts, seq)


def decide_status_changes(changes: DataFrame, shipments: DataFrame) -> StatusBatch:
    """Validate a batch of status changes against the shipments as they were before it.

    Rows repeating a seq are copies of one message and count once. ``invalid``: null or 0
    shipment id, null or '' status (a blank ' ' passes), null ts. ``constraint``: no such
    shipment. Actors are not checked; status is free text.
    """
    c = changes.dropDuplicates(["seq"])
    known = restrict_to(shipments.select("id"), "id", c, "shipment_id").select(
        F.col("id").alias("_sid"))
    c = c.join(known, c["shipment_id"] == known["_sid"], "left")
    outcome = first_failure(
        (F.col("shipment_id").isNull() | (F.col("shipment_id") == 0)
         | F.col("status").isNull() | (F.col("status") == "") | F.col("ts").isNull(), "invalid"),
        (F.col("_sid").isNull(), "constraint"))
    # decided once: outcomes, the log and the new statuses all read this one copy
    c = c.withColumn("outcome", F.coalesce(outcome, F.lit("accepted"))).drop("_sid").checkpoint()
    accepted = c.where(F.col("outcome") == "accepted")
    latest = (accepted.groupBy("shipment_id")
              .agg(F.max(F.struct("ts", "seq", "status")).alias("_w"))
              .select(F.col("shipment_id").alias("_wid"), F.col("_w.ts").alias("_wts"),
                      F.col("_w.seq").alias("_wseq"), F.col("_w.status").alias("_wstatus")))
    return StatusBatch(c.select("seq", "shipment_id", "ts", "outcome"), accepted, latest)


def apply_latest_status(shipments: DataFrame, latest: DataFrame) -> DataFrame:
    """Move each shipment to its latest accepted change unless the change is older than the
    stored ``updated_at``; all other columns stay as they are."""
    j = shipments.join(latest, shipments["id"] == latest["_wid"], "left")
    moves = F.col("_wid").isNotNull() & (F.col("updated_at").isNull()
                                         | (F.col("_wts") >= F.col("updated_at")))
    cols = []
    for name in shipments.columns:
        if name == "status":
            cols.append(F.when(moves, F.col("_wstatus")).otherwise(F.col("status")).alias(name))
        elif name == "updated_at":
            cols.append(F.when(moves, F.col("_wts")).otherwise(F.col("updated_at")).alias(name))
        else:
            cols.append(shipments[name])
    return j.select(*cols)


def log_entries(accepted: DataFrame, start_after: int) -> DataFrame:
    """One tracking update per accepted change, ids above ``start_after`` in seq order."""
    rows = accepted.select(
        "seq", F.col("shipment_id"), F.col("status"),
        F.coalesce(F.col("location"), F.lit("")).alias("location"),
        F.col("ts").alias("timestamp"), F.col("actor_id").alias("created_by"),
        F.col("received_at").alias("created_at"))
    numbered = assign_ids(rows, [F.col("seq").asc()], start_after)
    return numbered.select(*[
        F.col(c) if c in numbered.columns else F.lit(None).cast(t).alias(c)
        for c, t in ((f.name, f.dataType) for f in schemas.TABLES["tracking_updates"].fields)
    ] + ["seq"])


def status_apply(shipments: DataFrame, updates: DataFrame, changes: DataFrame,
                 log_high_water: int | None = None) -> ChangeResult:
    """Apply a batch of status changes: log every accepted change, move current statuses."""
    batch = decide_status_changes(changes, shipments)
    new_shipments = apply_latest_status(shipments, batch.latest)
    start = high_water(updates) if log_high_water is None else log_high_water
    log = log_entries(batch.accepted, start)
    report = new_shipments.select("id", "status", "updated_at")
    return ChangeResult(
        report,
        {"shipments": new_shipments, "tracking_updates_appended": log.drop("seq")},
        rejects(batch.outcomes, ("accepted",)))


def stale_status_changes(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Accepted changes that were logged but did not set their shipment's status, and why."""
    batch = decide_status_changes(changes, shipments)
    stored = shipments.select(F.col("id").alias("_sid"), F.col("updated_at").alias("_stored"))
    a = (batch.accepted.select("seq", "shipment_id", "ts")
         .join(stored, F.col("shipment_id") == F.col("_sid"), "inner")
         .join(batch.latest, F.col("shipment_id") == F.col("_wid"), "inner"))
    older = F.col("_stored").isNotNull() & (F.col("ts") < F.col("_stored"))
    winner = F.col("seq") == F.col("_wseq")
    reason = F.when(older, "older_than_stored").when(~winner, "superseded")
    return a.select("seq", "shipment_id", "ts", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def shipments_create(shipments: DataFrame, updates: DataFrame, users: DataFrame,
                     zones: DataFrame, parsed: DataFrame, salt: int = 0) -> ChangeResult:
    """Book parcels from ``POST /shipments`` requests, each with a first ``pending`` event."""
    f, k = F.col("fields"), F.col("kinds")
    reqs = parsed.where(F.col("action") == "POST /shipments")
    zone_id = f["zone_id"].try_cast("decimal(38,10)")
    weight = R.round_money(f["weight"])
    reqs = reqs.withColumn("_zone", zone_id.cast("bigint")).withColumn("_weight", weight)
    z = zones.select(F.col("id").alias("_zid"))
    u = restrict_to(users.select("id"), "id", reqs, "actor_id").select(F.col("id").alias("_uid"))
    reqs = (reqs.join(z, reqs["_zone"] == z["_zid"], "left")
            .join(u, reqs["actor_id"] == u["_uid"], "left"))
    number_sent_as_text = (k["weight"] == "string") | (k["zone_id"] == "string")
    fractional_zone = (k["zone_id"] == "number") & (zone_id != F.floor(zone_id))
    outcome = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (f.isNull() | number_sent_as_text | fractional_zone, "invalid_json"),
        (R.blank_text(f, "origin") | R.blank_text(f, "destination") | R.blank_id(f, "zone_id")
         | R.not_positive(f, "weight"), "invalid"),
        (F.col("_zid").isNull() | F.col("_uid").isNull() | F.col("_weight").isNull(),
         "constraint"))
    staged = reqs.withColumn("outcome", F.coalesce(outcome, F.lit("accepted"))).select(
        "seq", "actor_id", "received_at", "outcome", "fields", "_weight", "_zone").checkpoint()
    accepted = staged.where(F.col("outcome") == "accepted").select(
        "seq", "actor_id", "received_at", F.col("fields")["origin"].alias("origin"),
        F.col("fields")["destination"].alias("destination"), "_weight", "_zone")
    accepted = assign_ids(accepted, [F.col("seq").asc()], high_water(shipments), "shipment_id")
    numbers = tracking_numbers_assign(
        accepted.select(F.col("shipment_id").alias("id")),
        shipments.select("tracking_number"), salt)
    accepted = accepted.join(numbers.withColumnRenamed("id", "shipment_id"), "shipment_id")
    values = {
        "id": F.col("shipment_id"), "tracking_number": F.col("tracking_number"),
        "origin": F.col("origin"), "destination": F.col("destination"),
        "weight": F.col("_weight"), "zone_id": F.col("_zone"), "status": F.lit("pending"),
        "customer_id": F.col("actor_id"), "driver_id": F.lit(None).cast("bigint"),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    }
    new_rows = accepted.select(*row_with_defaults("shipments", values))
    events = accepted.select(
        "seq", "shipment_id", F.lit("pending").alias("status"), F.col("origin").alias("location"),
        F.col("received_at").alias("ts"), "actor_id", "received_at")
    log = log_entries(events, high_water(updates)).drop("seq")
    report = staged.select("seq", "outcome").join(
        accepted.select("seq", "shipment_id", "tracking_number"), "seq", "left")
    return ChangeResult(
        report,
        {"shipments_appended": new_rows, "tracking_updates_appended": log},
        rejects(report, ("accepted",)))
