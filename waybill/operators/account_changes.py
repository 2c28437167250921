"""Account changes: registration, updates, upserts by email and deletion with cascades.

Checks use the tables as they were before the batch. Within a batch the earliest accepted
request claims an email; for updates the highest accepted seq per account sets its fields.
Passwords never reach a result: requests carry only precomputed hashes and password lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R
from waybill.operators.outcomes import ChangeResult, first_failure, rejects
from waybill.plans.sizing import restrict_to
from waybill.plans.firsts import with_earliest
from waybill.plans.ids import assign_ids, high_water

ADMIN_CREATE = ["POST /users", "POST /drivers"]
REGISTER_ACTIONS = ["POST /auth/register"] + ADMIN_CREATE


def _is_admin(role: Column) -> Column:
    return F.coalesce(role == "admin", F.lit(False))


def _later_claim(df: DataFrame, candidate: str, key: str, order: str = "seq") -> DataFrame:
    """Flag ``_later`` on candidates that are not the earliest candidate claiming ``key``."""
    df = with_earliest(df, key, F.col(candidate), order)
    return df.withColumn("_later", F.col(candidate) & (F.col(order) > F.col("_first_order")))


def users_register(users: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Create accounts from sign-up, admin-create and driver-create requests."""
    f, k = F.col("fields"), F.col("kinds")
    reqs = parsed.where(F.col("action").isin(REGISTER_ACTIONS))
    admin_action = F.col("action").isin(ADMIN_CREATE)
    role = F.when(F.col("action") == "POST /drivers", F.lit("driver")).otherwise(f["role"])
    reqs = reqs.withColumn("_role", role).withColumn("_email", f["email"])
    stored = restrict_to(users.select("email"), "email", reqs, "_email").select(
        F.col("email").alias("_taken")).distinct()
    reqs = reqs.join(stored, reqs["_email"] == stored["_taken"], "left")
    before_conflict = first_failure(
        (admin_action & F.col("actor_id").isNull(), "unauthorized"),
        ((admin_action & ~_is_admin(F.col("actor_role")))
         | ((F.col("action") == "POST /auth/register") & (f["role"] == "admin")
            & ~_is_admin(F.col("actor_role"))), "forbidden"),
        (f.isNull(), "invalid_json"),
        (R.blank_text(f, "name") | ~R.valid_email(f["email"])
         | F.col("password_length").isNull() | (F.col("password_length") < 6)
         | R.blank_text(f, "password_hash")
         | ~F.coalesce(F.col("_role").isin("admin", "driver", "client"), F.lit(False)),
         "invalid"),
        (F.col("_taken").isNotNull(), "conflict"))
    staged = reqs.withColumn("_pre", before_conflict)
    staged = _later_claim(staged.withColumn("_cand", F.col("_pre").isNull()), "_cand", "_email")
    staged = staged.withColumn(
        "outcome", F.coalesce(F.col("_pre"),
                              F.when(F.col("_later"), F.lit("conflict")),
                              F.lit("accepted")))
    # decided once: the report, the new rows and the rejects all read this one copy
    staged = staged.select("seq", "received_at", "outcome", "fields", "_email",
                           "_role").checkpoint()
    accepted = staged.where(F.col("outcome") == "accepted").select(
        "seq", "received_at", F.col("fields")["name"].alias("name"),
        F.col("_email").alias("email"), F.col("fields")["password_hash"].alias("password_hash"),
        F.col("_role").alias("role"))
    accepted = assign_ids(accepted, [F.col("seq").asc()], high_water(users), "user_id")
    new_rows = accepted.select(
        F.col("user_id").alias("id"), "name", "email", "password_hash", "role",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("avatar_url"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    report = staged.select("seq", "outcome").join(
        accepted.select("seq", "user_id", "email", "role"), "seq", "left")
    return ChangeResult(report, {"users_appended": new_rows},
                        rejects(report, ("accepted",)))


UPDATE_MODES = {
    "PUT /users/profile": "profile",
    "PUT /users/{id}": "admin",
    "PUT /drivers/{id}": "driver",
    "POST /users/change-password": "credential",
    "POST /users/{id}/reset-password": "credential",
}
SELF_ACTIONS = ["PUT /users/profile", "POST /users/change-password"]


def users_update(users: DataFrame, parsed: DataFrame) -> ChangeResult:
    """Apply profile, admin, driver and credential updates; the last accepted change wins."""
    f = F.col("fields")
    reqs = parsed.where(F.col("action").isin(list(UPDATE_MODES)))
    action = F.col("action")
    by_path = ~action.isin(SELF_ACTIONS)
    admin_only = action.isin("PUT /users/{id}", "PUT /drivers/{id}",
                             "POST /users/{id}/reset-password")
    target = F.when(by_path, R.whole_number(F.col("path_arg"))).otherwise(F.col("actor_id"))
    sets_identity = action.isin("PUT /users/profile", "PUT /users/{id}", "PUT /drivers/{id}")
    reqs = reqs.withColumn("_target", target).withColumn(
        "_email", F.when(sets_identity, f["email"]))
    u = restrict_to(users, "id", reqs, "_target").select(F.col("id").alias("_uid"),
                                                         F.col("role").alias("_urole"))
    reqs = reqs.join(u, reqs["_target"] == u["_uid"], "left")
    holders = restrict_to(users, "email", reqs, "_email").select(
        F.col("email").alias("_held"), F.col("id").alias("_holder"))
    taken = (reqs.select("seq", "_email", "_target")
             .join(holders, F.col("_email") == F.col("_held"), "inner")
             .where(F.col("_target").isNull() | (F.col("_holder") != F.col("_target")))
             .select("seq").distinct().withColumn("_taken", F.lit(True)))
    reqs = reqs.join(taken, "seq", "left")
    invalid_body = (
        (sets_identity & (R.blank_text(f, "name") | ~R.valid_email(f["email"])))
        | ((action == "PUT /users/{id}")
           & ~F.coalesce(f["role"].isin("admin", "driver", "client"), F.lit(False)))
        | ((action == "PUT /drivers/{id}")
           & ~F.coalesce(f["status"].isin("available", "busy", "offline"), F.lit(False)))
        | (action.isin("POST /users/change-password", "POST /users/{id}/reset-password")
           & R.blank_text(f, "password_hash")))
    pre = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (admin_only & ~_is_admin(F.col("actor_role")), "forbidden"),
        (by_path & F.col("_target").isNull(), "invalid"),
        (f.isNull(), "invalid_json"),
        (invalid_body, "invalid"),
        (F.col("_taken").isNotNull(), "conflict"))
    staged = reqs.withColumn("_pre", pre)
    missing = F.col("_uid").isNull() | ((action == "PUT /drivers/{id}")
                                        & ~F.coalesce(F.col("_urole") == "driver", F.lit(False)))
    # an email claimed for another account by an earlier accepted request conflicts too
    claim_ok = F.col("_pre").isNull() & F.col("_email").isNotNull() & ~missing
    staged = with_earliest(staged, "_email", claim_ok, "seq", carry="_target")
    first_owner = F.when(F.col("seq") > F.col("_first_order"), F.col("_first_carry"))
    staged = staged.withColumn("_claimed_by", F.when(F.col("_pre").isNull(), first_owner))
    staged = staged.withColumn("outcome", F.coalesce(
        F.col("_pre"),
        F.when(F.col("_claimed_by").isNotNull() & (F.col("_claimed_by") != F.col("_target")),
               F.lit("conflict")),
        F.when(missing, F.lit("not_found")),
        F.lit("accepted")))
    # decided once: the new table and the rejects both read this one copy
    staged = staged.select("seq", "action", "received_at", "outcome", "fields", "_target",
                           "_email").checkpoint()
    accepted = staged.where(F.col("outcome") == "accepted").select(
        "seq", "_target", "action", "received_at",
        F.col("fields")["name"].alias("_name"), F.col("_email"),
        F.col("fields")["role"].alias("_role"),
        F.col("fields")["password_hash"].alias("_hash"))
    # per account and field group, the highest accepted seq sets the values
    identity = (accepted.where(F.col("action").isin("PUT /users/profile", "PUT /users/{id}",
                                                     "PUT /drivers/{id}"))
                .groupBy("_target").agg(F.max_by(F.struct("_name", "_email"), "seq").alias("_id")))
    roles = (accepted.where(F.col("action") == "PUT /users/{id}")
             .groupBy("_target").agg(F.max_by("_role", "seq").alias("_newrole")))
    hashes = (accepted.where(F.col("action").isin("POST /users/change-password",
                                                   "POST /users/{id}/reset-password"))
              .groupBy("_target").agg(F.max_by("_hash", "seq").alias("_newhash")))
    touched = accepted.groupBy("_target").agg(F.max_by("received_at", "seq").alias("_touched"))
    changes = (touched.join(identity, "_target", "left").join(roles, "_target", "left")
               .join(hashes, "_target", "left"))
    j = users.join(changes, users["id"] == changes["_target"], "left")
    new_cols = []
    for c in users.columns:
        if c == "name":
            new_cols.append(F.coalesce(F.when(F.col("_id").isNotNull(), F.col("_id._name")),
                                       F.col("name")).alias(c))
        elif c == "email":
            new_cols.append(F.coalesce(F.when(F.col("_id").isNotNull(), F.col("_id._email")),
                                       F.col("email")).alias(c))
        elif c == "role":
            new_cols.append(F.coalesce(F.col("_newrole"), F.col("role")).alias(c))
        elif c == "password_hash":
            new_cols.append(F.coalesce(F.col("_newhash"), F.col("password_hash")).alias(c))
        elif c == "updated_at":
            new_cols.append(F.coalesce(F.col("_touched"), F.col("updated_at")).alias(c))
        else:
            new_cols.append(users[c])
    new_users = j.select(*new_cols)
    report = new_users.select("id", "name", "email", "role", "password_hash", "updated_at")
    return ChangeResult(report, {"users": new_users},
                        rejects(staged.select("seq", "outcome"), ("accepted",)))


def users_upsert(users: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert ``POST /users`` bodies by exact email: a known email only gets a new hash."""
    f, k = F.col("fields"), F.col("kinds")
    ok = F.col("fields").isNotNull()
    for key in ("name", "email", "password_hash", "role"):
        ok = ok & (k[key] == "string") & (f[key] != "")
    rows = parsed.where((F.col("action") == "POST /users") & ok).select(
        "seq", "received_at", f["name"].alias("name"), f["email"].alias("email"),
        f["password_hash"].alias("password_hash"), f["role"].alias("role")).checkpoint()
    stored = users.select(F.col("email").alias("_stored")).where(
        F.col("_stored").isNotNull()).distinct()
    new_emails = rows.join(stored, rows["email"] == stored["_stored"], "left_anti")
    firsts = new_emails.groupBy("email").agg(
        F.min_by(F.struct("seq", "name", "role", "password_hash", "received_at"), "seq")
        .alias("_r"))
    inserted = assign_ids(
        firsts.select("email", F.col("_r.seq").alias("seq"), F.col("_r.name").alias("name"),
                      F.col("_r.role").alias("role"),
                      F.col("_r.password_hash").alias("password_hash"),
                      F.col("_r.received_at").alias("received_at")),
        [F.col("seq").asc()], high_water(users))
    base = users.unionByName(inserted.select(
        "id", "name", "email", "password_hash", "role",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("avatar_url"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at")))
    # later rows with an email (stored, or inserted by an earlier row) update the hash
    first_seq = inserted.select(F.col("email").alias("_e"), F.col("seq").alias("_first"))
    updates = (rows.join(first_seq, rows["email"] == first_seq["_e"], "left")
               .where(F.col("_first").isNull() | (F.col("seq") > F.col("_first")))
               .groupBy("email")
               .agg(F.max_by(F.struct("password_hash", "received_at"), "seq").alias("_u")))
    j = base.join(updates.withColumnRenamed("email", "_ue"), F.col("email") == F.col("_ue"),
                  "left")
    cols = []
    for c in users.columns:
        if c == "password_hash":
            cols.append(F.coalesce(F.col("_u.password_hash"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_u").isNotNull(), F.col("_u.received_at"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


DELETE_ACTIONS = ["DELETE /users/{id}", "DELETE /drivers/{id}"]


def users_delete(tables: dict[str, DataFrame], parsed: DataFrame) -> ChangeResult:
    """Delete accounts on admin request, refusing self-deletion and referenced users, and
    cascade to profiles, their addresses, driver profiles, ratings and notifications."""
    users = tables["users"]
    reqs = parsed.where(F.col("action").isin(DELETE_ACTIONS)).withColumn(
        "user_id", R.whole_number(F.col("path_arg")))
    u = restrict_to(users, "id", reqs, "user_id").select(F.col("id").alias("_uid"),
                                                          F.col("role").alias("_urole"))
    s = tables["shipments"]
    # only the requested ids matter: each referencing column is scanned against them
    referenced = (restrict_to(s, "customer_id", reqs, "user_id")
                  .select(F.col("customer_id").alias("_ref"))
                  .unionByName(restrict_to(s, "driver_id", reqs, "user_id")
                               .select(F.col("driver_id").alias("_ref")))
                  .unionByName(restrict_to(tables["tracking_updates"], "created_by", reqs,
                                           "user_id").select(F.col("created_by").alias("_ref")))
                  .distinct())
    reqs = (reqs.join(u, reqs["user_id"] == u["_uid"], "left")
            .join(referenced, reqs["user_id"] == referenced["_ref"], "left"))
    missing = F.col("_uid").isNull() | ((F.col("action") == "DELETE /drivers/{id}")
                                        & ~F.coalesce(F.col("_urole") == "driver", F.lit(False)))
    gate = first_failure(
        (F.col("actor_id").isNull(), "unauthorized"),
        (~_is_admin(F.col("actor_role")), "forbidden"),
        (F.col("user_id").isNull(), "invalid"),
        (F.col("user_id") == F.col("actor_id"), "self_delete"),
        (missing, "not_found"))
    staged = reqs.withColumn("_gate", gate)
    passing = with_earliest(staged.where(F.col("_gate").isNull()), "user_id", F.lit(True))
    passing = passing.withColumn(
        "outcome", F.when(F.col("_ref").isNotNull(), "constraint")
        .when(F.col("seq") > F.col("_first_order"), "not_found").otherwise("deleted"))
    # decided once: no new table looks at the shipments or the event log again
    report = (staged.where(F.col("_gate").isNotNull())
              .select("seq", "user_id", F.col("_gate").alias("outcome"))
              .unionByName(passing.select("seq", "user_id", "outcome"))).checkpoint()
    gone = report.where(F.col("outcome") == "deleted").select(F.col("user_id").alias("_gone"))
    gone_ids = gone.distinct()

    def drop_where(df: DataFrame, col: str) -> DataFrame:
        return df.join(gone_ids, df[col] == gone_ids["_gone"], "left_anti")

    customers = tables["customers"]
    gone_customers = customers.join(gone_ids, customers["user_id"] == gone_ids["_gone"],
                                    "left_semi").select(F.col("id").alias("_gc"))
    addresses = tables["customer_addresses"]
    new = {
        "users": drop_where(users, "id"),
        "customers": drop_where(customers, "user_id"),
        "customer_addresses": addresses.join(
            gone_customers, addresses["customer_id"] == gone_customers["_gc"], "left_anti"),
        "drivers": drop_where(tables["drivers"], "user_id"),
        "driver_ratings": drop_where(drop_where(tables["driver_ratings"], "driver_id"),
                                     "customer_id"),
        "notifications": drop_where(tables["notifications"], "user_id"),
    }
    return ChangeResult(report, new, rejects(report, ("deleted",)))
