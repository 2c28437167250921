"""Loading listed accounts and settings where absent, and notices of status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.outcomes import row_with_defaults
from waybill.operators.tariffs import insert_if_absent
from waybill.operators.shipment_changes import decide_status_changes
from waybill.functions.ordering import wall_clock
from waybill.plans.ids import assign_ids, high_water
from waybill.plans.sizing import restrict_to


def _load(stored: DataFrame, incoming: DataFrame, key: str, broken: Column,
          table: str) -> tuple[DataFrame, DataFrame]:
    """(outcome of every incoming row, inserted rows with their ids)."""
    checked = incoming.withColumn("broken", F.coalesce(broken, F.lit(False)))
    inserted = insert_if_absent(stored, checked.where("not broken").drop("broken"), key).checkpoint()
    outcome = F.when(F.col("broken"), "constraint").when(F.col("id").isNull(), "skipped").otherwise(
        "inserted")
    report = checked.select("seq", key, "broken").join(inserted.select("seq", "id"), "seq", "left")
    return report.select(F.lit(table).alias("table_name"), "seq", F.col(key).alias("key"),
                         outcome.alias("outcome"), "id"), inserted


def seed_load(users: DataFrame, settings: DataFrame, seed_users: DataFrame,
              seed_settings: DataFrame, now) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(report, new rows of ``users`` and ``system_settings``) for listed accounts and settings.

    Stored rows win, then the first listed one with an email (or a setting's key); emails and keys
    compare exactly. A row that breaks a rule of its table is refused and claims nothing. Loading
    the same lists again inserts nothing.
    """
    roles = schemas.CHECKS["users"]["role"]
    broken = (F.col("name").isNull() | F.col("email").isNull() | F.col("password_hash").isNull()
              | ~F.coalesce(F.col("role").isin(roles), F.lit(False)))
    accounts, new_users = _load(users, seed_users, "email", broken, "users")
    keys, new_settings = _load(settings, seed_settings, "key", F.col("key").isNull(),
                               "system_settings")
    stamps = {"created_at": wall_clock(now), "updated_at": wall_clock(now)}
    rows = {
        "users": new_users.select(*row_with_defaults("users", stamps | {
            c: F.col(c) for c in ("id", "name", "email", "password_hash", "role", "phone")})),
        "system_settings": new_settings.select(*row_with_defaults("system_settings", stamps | {
            c: F.col(c) for c in ("id", "key", "value", "description")}))}
    return accounts.unionByName(keys), rows


def status_notifications(changes: DataFrame, shipments: DataFrame, users: DataFrame,
                         notifications: DataFrame) -> DataFrame:
    """``seq`` and a new notification for every accepted status change whose parcel belongs to an
    account; late changes and ones that never became current are told too."""
    accepted = decide_status_changes(changes, shipments).accepted
    parcels = restrict_to(shipments.select("id", "tracking_number", "customer_id"), "id", accepted,
                          "shipment_id").withColumnsRenamed({"id": "parcel"})
    told = accepted.select("seq", "shipment_id", "status", "received_at").join(
        parcels, F.col("shipment_id") == F.col("parcel"))
    owners = restrict_to(users.select(F.col("id").alias("owner")), "owner", told, "customer_id")
    told = told.join(owners, F.col("customer_id") == F.col("owner"), "left_semi")
    numbered = assign_ids(told, [F.col("seq").asc()], high_water(notifications))
    message = F.concat(F.lit("Parcel "), "tracking_number", F.lit(" is now: "), "status")
    return numbered.select("seq", *row_with_defaults("notifications", {
        "id": F.col("id"), "user_id": F.col("customer_id"), "title": F.lit("Parcel update"),
        "message": message, "type": F.lit("info"), "is_read": F.lit(False),
        "related_shipment_id": F.col("shipment_id"), "created_at": F.col("received_at")}))
