"""Applying a whole log of change requests: every kind in its turn, on the tables so far."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R
from waybill.operators import account_changes as accounts
from waybill.operators import profiles, shipment_changes, tariffs
from waybill.operators.outcomes import ChangeResult, first_failure, rejects
from waybill.plans.sizing import restrict_to

STATUS_ACTION = "PUT /shipments/{id}/status"


def status_requests(shipments: DataFrame, updates: DataFrame, users: DataFrame,
                    parsed: DataFrame) -> ChangeResult:
    """Apply the status changes that callers asked for, each at the time it was received."""
    f = F.col("fields")
    reqs = parsed.where(F.col("action") == STATUS_ACTION).withColumn(
        "shipment_id", R.whole_number(F.col("path_arg")))
    known = restrict_to(shipments.select("id"), "id", reqs, "shipment_id").select(
        F.col("id").alias("_sid"))
    actors = restrict_to(users.select("id"), "id", reqs, "actor_id").select(
        F.col("id").alias("_uid"))
    outcome = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (F.col("shipment_id").isNull(), "invalid"),
        (f.isNull(), "invalid_json"),
        (R.blank_text(f, "status"), "invalid"),
        (F.col("_sid").isNull() | F.col("_uid").isNull(), "constraint"))
    staged = reqs.join(known, F.col("shipment_id") == F.col("_sid"), "left").join(
        actors, F.col("actor_id") == F.col("_uid"), "left").select(
        "seq", "shipment_id", f["status"].alias("status"), f["location"].alias("location"),
        F.col("received_at").alias("ts"), "actor_id", "actor_role", "received_at",
        F.coalesce(outcome, F.lit("accepted")).alias("outcome")).checkpoint()
    applied = shipment_changes.status_apply(
        shipments, updates, staged.where(F.col("outcome") == "accepted").drop("outcome"))
    report = staged.select("seq", "outcome")
    return ChangeResult(report, applied.tables, rejects(report, ("accepted",)))


#: The requests of each step and what applies them to the tables so far, in order.
STEPS: list[tuple[list[str], Callable[[Mapping[str, DataFrame], DataFrame], ChangeResult]]] = [
    (accounts.REGISTER_ACTIONS, lambda t, r: accounts.users_register(t["users"], r)),
    (list(accounts.UPDATE_MODES), lambda t, r: accounts.users_update(t["users"], r)),
    (accounts.DELETE_ACTIONS, accounts.users_delete),
    (["POST /zones"], lambda t, r: tariffs.zones_create(t["zones"], r)),
    (["PUT /zones/{id}"], lambda t, r: tariffs.zones_update(t["zones"], r)),
    (["DELETE /zones/{id}"], lambda t, r: tariffs.zones_delete(t["zones"], t["shipments"], r)),
    (profiles.CUSTOMER_ACTIONS, profiles.customers_change),
    (["POST /customers/{id}/addresses"], lambda t, r: profiles.addresses_add(
        t["customer_addresses"], t["customers"], r)),
    (["POST /shipments"], lambda t, r: shipment_changes.shipments_create(
        t["shipments"], t["tracking_updates"], t["users"], t["zones"], r)),
    ([STATUS_ACTION], lambda t, r: status_requests(
        t["shipments"], t["tracking_updates"], t["users"], r)),
]


def apply_requests(tables, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seq, action, outcome) of every change request of the log, and (seq, reason) of those
    refused.

    ``tables`` is a :class:`waybill.sources.releases.TableSet`; after each step it holds the changed
    tables, stored but not yet published. ``outcome`` is ``accepted`` or the reason.
    """
    refused = None
    for _actions, apply in STEPS:
        result = apply(tables, parsed)
        tables.change(result.tables)
        step = result.rejected.select("seq", "reason").checkpoint()
        refused = step if refused is None else refused.unionByName(step)
    handled = [action for actions, _apply in STEPS for action in actions]
    report = parsed.where(F.col("action").isin(handled)).select("seq", "action").join(
        refused, "seq", "left").select("seq", "action", F.coalesce("reason", F.lit("accepted"))
                                       .alias("outcome"))
    return report, refused


def new_breaches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Breaches of declared rules that a run has added."""
    return after.join(before, ["table_name", "id", "rule"], "left_anti")
