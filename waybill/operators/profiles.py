"""Business and driver profiles: backfills for accounts without one, customer profile changes
and new addresses.

Backfills never invent data: a value the new profile needs but the account lacks (such as a
phone number) skips that account with a reason instead. Running a backfill again after its
rows were appended adds nothing, because only accounts without a profile are considered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R
from waybill.functions.ordering import wall_clock
from waybill.operators.outcomes import ChangeResult, first_failure, rejects, row_with_defaults
from waybill.plans.sizing import restrict_to
from waybill.plans.firsts import with_earliest
from waybill.plans.ids import assign_ids, high_water


def company_name_for(name):
    """``<name> Corporation`` when the name contains 'Client' (case-sensitive), otherwise
    ``<name> Enterprises``."""
    return F.when(name.contains("Client"), F.concat(name, F.lit(" Corporation"))).otherwise(
        F.concat(name, F.lit(" Enterprises")))


def customers_backfill(users: DataFrame, customers: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """(report, new customer rows) for client accounts that have no business profile."""
    have = customers.select(F.col("user_id").alias("_has")).where(F.col("_has").isNotNull())
    clients = (users.where(F.col("role") == "client")
               .join(have, users["id"] == have["_has"], "left_anti")
               .select(F.col("id").alias("user_id"), "name", "phone"))
    ok = F.col("phone").isNotNull() & (F.col("phone") != "")
    staged = clients.withColumn("outcome", F.when(ok, "accepted").otherwise("invalid"))
    accepted = assign_ids(staged.where(F.col("outcome") == "accepted"),
                          [F.col("user_id").asc()], high_water(customers))
    skipped = staged.where(F.col("outcome") != "accepted").withColumn(
        "id", F.lit(None).cast("bigint"))
    both = accepted.unionByName(skipped)
    report = both.select(
        "user_id", "outcome", "id", company_name_for(F.col("name")).alias("company_name"),
        F.col("name").alias("contact_person"),
        F.when(F.col("outcome") == "accepted", F.col("phone")).alias("phone"),
        F.lit("active").alias("status"))
    new_rows = accepted.select(*row_with_defaults("customers", {
        "id": F.col("id"), "user_id": F.col("user_id"),
        "company_name": company_name_for(F.col("name")), "contact_person": F.col("name"),
        "phone": F.col("phone"), "status": F.lit("active"),
        "created_at": wall_clock(now), "updated_at": wall_clock(now)}))
    return report, new_rows


def drivers_backfill(users: DataFrame, drivers: DataFrame, now,
                     details: DataFrame | None = None) -> DataFrame:
    """New driver profiles for driver accounts without one, with the declared defaults.

    ``details`` (keyed by ``user_id``) may supply licence and vehicle columns; absent it, those
    stay null rather than being made up.
    """
    have = drivers.select(F.col("user_id").alias("_has")).where(F.col("_has").isNotNull())
    missing = (users.where(F.col("role") == "driver")
               .join(have, users["id"] == have["_has"], "left_anti")
               .select(F.col("id").alias("user_id")))
    if details is not None:
        missing = missing.join(details, "user_id", "left")
    numbered = assign_ids(missing, [F.col("user_id").asc()], high_water(drivers))
    values = {c: F.col(c) for c in numbered.columns}
    values.update({"status": F.lit("available"), "rating": F.lit(0),
                   "total_deliveries": F.lit(0), "successful_deliveries": F.lit(0),
                   "hire_date": F.to_date(wall_clock(now)), "created_at": wall_clock(now),
                   "updated_at": wall_clock(now)})
    return numbered.select(*row_with_defaults("drivers", values))


def addresses_backfill(customers: DataFrame, addresses: DataFrame, details: DataFrame,
                       now) -> tuple[DataFrame, DataFrame]:
    """(report, new address rows): one default ``both`` / ``Head Office`` address for every
    customer without any, taken from ``details`` (customer_id, address_line1, city,
    state_province, postal_code, country). A customer whose details lack a required value is
    skipped as ``invalid``."""
    has = addresses.select(F.col("customer_id").alias("_has")).where(F.col("_has").isNotNull())
    bare = customers.select(F.col("id").alias("customer_id")).join(
        has, F.col("customer_id") == F.col("_has"), "left_anti")
    d = details.dropDuplicates(["customer_id"])
    j = bare.join(d, "customer_id", "left")
    ok = (F.coalesce(F.col("address_line1") != "", F.lit(False))
          & F.coalesce(F.col("city") != "", F.lit(False))
          & F.coalesce(F.col("country") != "", F.lit(False)))
    staged = j.withColumn("outcome", F.when(ok, "accepted").otherwise("invalid"))
    accepted = assign_ids(staged.where(F.col("outcome") == "accepted"),
                          [F.col("customer_id").asc()], high_water(addresses))
    report = staged.where(F.col("outcome") != "accepted").withColumn(
        "id", F.lit(None).cast("bigint")).unionByName(accepted).select(
        "customer_id", "outcome", "id", "city", "country")
    new_rows = accepted.select(*row_with_defaults("customer_addresses", {
        "id": F.col("id"), "customer_id": F.col("customer_id"), "type": F.lit("both"),
        "label": F.lit("Head Office"), "address_line1": F.col("address_line1"),
        "city": F.col("city"), "state_province": F.col("state_province"),
        "postal_code": F.col("postal_code"), "country": F.col("country"),
        "is_default": F.lit(True), "created_at": wall_clock(now), "updated_at": wall_clock(now)}))
    return report, new_rows


CUSTOMER_ACTIONS = ["POST /customers", "PUT /customers/{id}", "DELETE /customers/{id}"]


def customers_change(tables: dict[str, DataFrame], parsed: DataFrame) -> ChangeResult:
    """Create, update and delete customer profiles from the customer endpoints."""
    users, customers = tables["users"], tables["customers"]
    f = F.col("fields")
    action = F.col("action")
    reqs = parsed.where(action.isin(CUSTOMER_ACTIONS))
    by_path = action != "POST /customers"
    reqs = reqs.withColumn("customer_id", F.when(by_path, R.whole_number(F.col("path_arg"))))
    reqs = reqs.withColumn("_new_user", F.when(~by_path, f["user_id"].try_cast("bigint")))
    known_c = restrict_to(customers.select("id"), "id", reqs, "customer_id").select(
        F.col("id").alias("_cid"))
    known_u = restrict_to(users.select("id"), "id", reqs, "_new_user").select(
        F.col("id").alias("_uid"))
    profiled = restrict_to(customers.select("user_id"), "user_id", reqs, "_new_user").select(
        F.col("user_id").alias("_puid")).distinct()
    reqs = (reqs.join(known_c, reqs["customer_id"] == known_c["_cid"], "left")
            .join(known_u, reqs["_new_user"] == known_u["_uid"], "left")
            .join(profiled, reqs["_new_user"] == profiled["_puid"], "left"))
    invalid_create = (R.blank_id(f, "user_id") | R.blank_text(f, "company_name")
                      | R.blank_text(f, "contact_person") | R.blank_text(f, "phone"))
    invalid_update = (R.blank_text(f, "company_name") | R.blank_text(f, "contact_person")
                      | R.blank_text(f, "phone")
                      | ~F.coalesce(f["status"].isin("active", "inactive", "suspended"),
                                    F.lit(False)))
    gate = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (by_path & F.col("customer_id").isNull(), "invalid"),
        ((action != "DELETE /customers/{id}") & f.isNull(), "invalid_json"),
        (((action == "POST /customers") & invalid_create)
         | ((action == "PUT /customers/{id}") & invalid_update), "invalid"),
        (((action == "POST /customers") & F.col("_uid").isNull())
         | (by_path & F.col("_cid").isNull()), "not_found"),
        ((action == "POST /customers") & F.col("_puid").isNotNull(), "conflict"))
    staged = reqs.withColumn("_gate", gate)
    # within the batch: a second create for one user conflicts; an earlier delete removes
    ok = F.col("_gate").isNull()
    staged = with_earliest(staged, "_new_user", ok & (action == "POST /customers"), name="_c")
    staged = with_earliest(staged, "customer_id", ok & (action == "DELETE /customers/{id}"),
                           name="_d")
    staged = staged.withColumn("outcome", F.coalesce(
        F.col("_gate"),
        F.when((action == "POST /customers") & (F.col("seq") > F.col("_c_order")),
               F.lit("conflict")),
        F.when(by_path & (F.col("seq") > F.col("_d_order")), F.lit("not_found")),
        F.lit("accepted")))
    # decided once: the report, the new tables and the rejects all read this one copy
    staged = staged.select("seq", "action", "received_at", "outcome", "fields", "customer_id",
                           "_new_user").checkpoint()
    acc = staged.where(F.col("outcome") == "accepted")
    creates = assign_ids(acc.where(action == "POST /customers"), [F.col("seq").asc()],
                         high_water(customers), "_created_id")
    new_rows = creates.select(*row_with_defaults("customers", {
        "id": F.col("_created_id"), "user_id": F.col("_new_user"),
        "company_name": f["company_name"], "contact_person": f["contact_person"],
        "phone": f["phone"], "alternate_phone": f["alternate_phone"], "email": f["email"],
        "website": f["website"], "tax_id": f["tax_id"], "business_type": f["business_type"],
        "business_registration": f["business_registration"], "status": F.lit("active"),
        "credit_limit": f["credit_limit"].try_cast("decimal(12,2)"),
        "payment_terms": f["payment_terms"], "notes": f["notes"],
        "created_at": F.col("received_at"), "updated_at": F.col("received_at")}))
    updatable = ["company_name", "contact_person", "phone", "alternate_phone", "email",
                 "website", "tax_id", "business_type", "business_registration", "status",
                 "credit_limit", "payment_terms", "notes"]

    def last_sent(c: str) -> Column:
        """The value of the last update that sends the field, in a struct so that a sent null
        differs from a field that none sends."""
        return F.max_by(F.struct(f[c].alias("v")),
                        F.when(F.map_contains_key(f, c), F.col("seq"))).alias(f"_u_{c}")

    updates = (acc.where(action == "PUT /customers/{id}")
               .groupBy("customer_id")
               .agg(F.max_by("received_at", "seq").alias("_updated"),
                    *[last_sent(c) for c in updatable]))
    deletes = acc.where(action == "DELETE /customers/{id}").select(
        F.col("customer_id").alias("_gone")).distinct()
    kept = customers.join(deletes, customers["id"] == deletes["_gone"], "left_anti")
    j = kept.join(updates, kept["id"] == updates["customer_id"], "left")
    cols = []
    for c in customers.columns:
        if c in updatable:
            cols.append(F.when(F.col(f"_u_{c}").isNotNull(),
                               F.col(f"_u_{c}.v").try_cast(customers.schema[c].dataType))
                        .otherwise(kept[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_updated"), F.col(c)).alias(c))
        else:
            cols.append(kept[c])
    new_customers = j.select(*cols).unionByName(new_rows)
    addresses = tables["customer_addresses"]
    new_addresses = addresses.join(deletes, addresses["customer_id"] == deletes["_gone"],
                                   "left_anti")
    report = staged.select("seq", "action", "outcome", "customer_id").join(
        creates.select("seq", "_created_id"), "seq", "left").select(
        "seq", "action", "outcome",
        F.coalesce(F.col("customer_id"), F.col("_created_id")).alias("customer_id"))
    return ChangeResult(report, {"customers": new_customers,
                                 "customer_addresses": new_addresses},
                        rejects(report, ("accepted",)))


def addresses_add(addresses: DataFrame, customers: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Append validated addresses to existing customers; several defaults are allowed."""
    f = F.col("fields")
    reqs = parsed.where(F.col("action") == "POST /customers/{id}/addresses").withColumn(
        "customer_id", R.whole_number(F.col("path_arg")))
    known = restrict_to(customers.select("id"), "id", reqs, "customer_id").select(
        F.col("id").alias("_cid")).distinct()
    reqs = reqs.join(known, reqs["customer_id"] == known["_cid"], "left")
    invalid = ~F.coalesce(f["type"].isin("billing", "shipping", "both"), F.lit(False))
    for key in ("label", "address_line1", "city", "state", "postal_code", "country"):
        invalid = invalid | R.blank_text(f, key)
    outcome = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (F.col("customer_id").isNull(), "invalid"),
        (f.isNull(), "invalid_json"),
        (invalid, "invalid"),
        (F.col("_cid").isNull(), "not_found"))
    staged = reqs.withColumn("outcome", F.coalesce(outcome, F.lit("accepted"))).select(
        "seq", "received_at", "outcome", "fields", "customer_id").checkpoint()
    acc = assign_ids(staged.where(F.col("outcome") == "accepted"), [F.col("seq").asc()],
                     high_water(addresses), "address_id")
    new_rows = acc.select(*row_with_defaults("customer_addresses", {
        "id": F.col("address_id"), "customer_id": F.col("customer_id"), "type": f["type"],
        "label": f["label"], "address_line1": f["address_line1"],
        "address_line2": f["address_line2"], "city": f["city"],
        "state_province": f["state"], "postal_code": f["postal_code"], "country": f["country"],
        "is_default": F.lit(False), "created_at": F.col("received_at"),
        "updated_at": F.col("received_at")}))
    report = staged.select("seq", "outcome", "customer_id").join(
        acc.select("seq", "address_id", f["type"].alias("type"), f["city"].alias("city"),
                   f["country"].alias("country")), "seq", "left").select(
        "seq", "outcome", "address_id", "customer_id", "type", "city", "country")
    return ChangeResult(report, {"customer_addresses_appended": new_rows},
                        rejects(report, ("accepted",)))
