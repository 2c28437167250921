"""Tariff changes: create, update and delete zones, and insert-if-absent loads by name.

A change job reads a batch of requests and the tables as they were before the batch, decides
one outcome per request (the first failed check wins), and computes the next table snapshot
with joins; nothing is updated in place. Accepted creations get dense ids above the table's
maximum in request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.requests import whole_number
from waybill.operators.outcomes import ChangeResult, first_failure, rejects
from waybill.operators.pricing import zone_request_fields
from waybill.plans.sizing import restrict_to
from waybill.plans.firsts import with_earliest
from waybill.plans.ids import assign_ids, high_water


def _admin_gate(parsed: DataFrame) -> list[tuple[Column, str]]:
    return [(F.col("actor_id").isNull(), "unauthorized"),
            (~F.coalesce(F.col("actor_role") == "admin", F.lit(False)), "forbidden")]


def zones_create(zones: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Create zones from ``POST /zones`` requests; names may repeat; price rounds to cents."""
    reqs = zone_request_fields(parsed.where(F.col("action") == "POST /zones"))
    outcome = first_failure(*_admin_gate(reqs),
                            (F.col("body_outcome").isNotNull(), "body"))
    staged = reqs.withColumn("_fail", outcome)
    staged = staged.withColumn(
        "outcome", F.when(F.col("_fail") == "body", F.col("body_outcome"))
        .otherwise(F.coalesce(F.col("_fail"), F.lit("accepted")))).select(
        "seq", "received_at", "outcome", "req_name", "req_price").checkpoint()
    accepted = staged.where(F.col("outcome") == "accepted").select(
        "seq", "req_name", "req_price", "received_at")
    new = assign_ids(accepted, [F.col("seq").asc()], high_water(zones), "zone_id")
    report = staged.select("seq", "outcome").join(
        new.select("seq", "zone_id", F.col("req_name").alias("name"),
                   F.col("req_price").alias("price_per_kg")), "seq", "left")
    rows = new.select(
        F.col("zone_id").alias("id"), F.col("req_name").alias("name"),
        F.lit(None).cast("string").alias("description"), F.col("req_price").alias("price_per_kg"),
        F.lit(None).cast("array<string>").alias("countries"), F.lit(True).alias("is_active"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return ChangeResult(report, {"zones": zones.unionByName(rows.select(
        *[F.col(c).cast(zones.schema[c].dataType).alias(c) for c in zones.columns]))},
                        rejects(report, ("accepted",)))


def zones_update(zones: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Replace name and rate of existing zones; the highest accepted seq per zone wins."""
    reqs = zone_request_fields(parsed.where(F.col("action") == "PUT /zones/{id}"))
    reqs = reqs.withColumn("zone_id", whole_number(F.col("path_arg")))
    known = zones.select(F.col("id").alias("_known"))
    reqs = reqs.join(known, reqs["zone_id"] == known["_known"], "left")
    outcome = first_failure(*_admin_gate(reqs),
                            (F.col("zone_id").isNull(), "invalid"),
                            (F.col("body_outcome").isNotNull(), "body"),
                            (F.col("_known").isNull(), "not_found"))
    staged = reqs.withColumn("_fail", outcome).withColumn(
        "outcome", F.when(F.col("_fail") == "body", F.col("body_outcome"))
        .otherwise(F.coalesce(F.col("_fail"), F.lit("accepted")))).select(
        "seq", "received_at", "outcome", "zone_id", "req_name", "req_price").checkpoint()
    accepted = staged.where(F.col("outcome") == "accepted")
    last = (accepted.groupBy("zone_id")
            .agg(F.max_by(F.struct("req_name", "req_price", "received_at"), F.col("seq"))
                 .alias("_u")))
    z = zones.join(last, zones["id"] == last["zone_id"], "left")
    hit = F.col("_u").isNotNull()
    cols = []
    for c in zones.columns:
        if c == "name":
            cols.append(F.when(hit, F.col("_u.req_name")).otherwise(F.col("name")).alias("name"))
        elif c == "price_per_kg":
            cols.append(F.when(hit, F.col("_u.req_price")).otherwise(F.col("price_per_kg"))
                        .alias("price_per_kg"))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("_u.received_at")).otherwise(F.col("updated_at"))
                        .alias("updated_at"))
        else:
            cols.append(zones[c])
    new_zones = z.select(*cols)
    report = staged.select("seq", "zone_id", "outcome")
    return ChangeResult(report, {"zones": new_zones}, rejects(report, ("accepted",)))


def zones_delete(zones: DataFrame, shipments: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Delete unused zones; a zone any shipment names is refused as ``constraint``."""
    reqs = parsed.where(F.col("action") == "DELETE /zones/{id}").withColumn(
        "zone_id", whole_number(F.col("path_arg")))
    known = zones.select(F.col("id").alias("_known")).distinct()
    used = restrict_to(shipments.select("zone_id"), "zone_id", reqs, "zone_id").select(
        F.col("zone_id").alias("_used")).distinct()
    reqs = (reqs.join(known, reqs["zone_id"] == known["_known"], "left")
            .join(used, reqs["zone_id"] == used["_used"], "left"))
    # a zone in use is never deleted; an unused one is gone for every later request
    gate = first_failure(*_admin_gate(reqs), (F.col("zone_id").isNull(), "invalid"),
                         (F.col("_known").isNull(), "not_found"))
    staged = reqs.withColumn("_gate", gate)
    passing = with_earliest(staged.where(F.col("_gate").isNull()), "zone_id", F.lit(True))
    passing = passing.withColumn(
        "outcome", F.when(F.col("_used").isNotNull(), "constraint")
        .when(F.col("seq") > F.col("_first_order"), "not_found").otherwise("deleted"))
    report = (staged.where(F.col("_gate").isNotNull())
              .select("seq", "zone_id", F.col("_gate").alias("outcome"))
              .unionByName(passing.select("seq", "zone_id", "outcome"))).checkpoint()
    gone = report.where(F.col("outcome") == "deleted").select(F.col("zone_id").alias("id"))
    new_zones = zones.join(gone, "id", "left_anti")
    return ChangeResult(report, {"zones": new_zones}, rejects(report, ("deleted",)))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: str,
                     order: str = "seq") -> DataFrame:
    """Rows of ``incoming`` to insert into ``stored`` with ``ON CONFLICT (key) DO NOTHING``.

    Stored rows win, then the first incoming row per key in ``order``; a null key never
    conflicts (each such row is kept). Kept rows get ids above the stored maximum in ``order``.
    Running again with the kept rows appended to ``stored`` keeps nothing.
    """
    fresh = incoming.join(stored.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
                          .distinct(), F.col(key) == F.col("_k"), "left_anti")
    firsts = with_earliest(fresh, key, F.lit(True), order)
    kept = firsts.where(F.col(key).isNull() | (F.col(order) == F.col("_first_order"))).drop(
        "_first_order")
    return assign_ids(kept, [F.col(order).asc()], high_water(stored))


def zones_insert_if_absent(zones: DataFrame, parsed: DataFrame) -> DataFrame:
    """Load zones by name from ``POST /zones`` bodies with a non-empty string name and a number
    price above 0 (access is not checked); the price rounds to cents as on creation."""
    reqs = zone_request_fields(parsed.where(F.col("action") == "POST /zones"))
    ok = (F.col("fields").isNotNull() & (F.col("kinds")["name"] == "string")
          & (F.col("req_name") != "")
          & (F.col("kinds")["price_per_kg"] == "number")
          & (F.col("fields")["price_per_kg"].try_cast("double") > 0)
          & F.col("req_price").isNotNull())
    incoming = reqs.where(ok).select("seq", F.col("req_name").alias("name"),
                                     F.col("req_price").alias("price_per_kg"))
    return insert_if_absent(zones, incoming, "name").select("seq", "id", "name", "price_per_kg")
