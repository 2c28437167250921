"""Account and driver reports: lists, lookups, counts, email checks and the driver fleet.

``password_hash`` never leaves these operators. Text compares exactly as stored (case and
spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.ordering import newest_first
from waybill.plans.numbering import number_rows
from waybill.plans.sizing import restrict_to

PUBLIC_USER_COLUMNS = ["id", "name", "email", "role", "created_at", "updated_at"]


def users_list(users: DataFrame, role: str | None = None) -> DataFrame:
    """Public columns of every account, or of one exact role; numbered newest first."""
    u = users.select(*PUBLIC_USER_COLUMNS)
    if role:
        u = u.where(F.col("role") == role)
    return number_rows(u, newest_first(), "position").select("position", *PUBLIC_USER_COLUMNS)


def users_lookup(users: DataFrame, keys: DataFrame, by: str = "id") -> DataFrame:
    """Public profile per requested key, or ``not_found``.

    ``by="id"`` looks up ``key_id`` (bigint) by account id; ``by="email"`` looks up ``key_email``
    by exact email text. Each distinct non-null key gives one row.
    """
    key = "key_id" if by == "id" else "key_email"
    k = keys.select(F.col(key).cast("bigint" if by == "id" else "string")).where(
        F.col(key).isNotNull()).distinct()
    u = restrict_to(users, by, k, key).select(
        F.col(by).alias("_match"), F.col("id").alias("_uid"), "name", "email", "role",
        "created_at", "updated_at")
    j = k.join(u, k[key] == u["_match"], "left")
    cols = [key, F.when(F.col("_uid").isNotNull(), "found").otherwise("not_found")
            .alias("outcome")]
    if by == "email":
        cols.append(F.col("_uid").alias("id"))
    return j.select(*cols, "name", "email", "role", "created_at", "updated_at")


def drivers_list(users: DataFrame, ids: list[int] | None = None,
                 status: str | None = None) -> DataFrame:
    """Driver accounts with the placeholder status, rating and delivery count of the list
    endpoint. ``status`` is accepted and, as on that endpoint, has no effect."""
    d = users.where(F.col("role") == "driver").select(*PUBLIC_USER_COLUMNS)
    if ids is not None:
        d = d.where(F.col("id").isin(ids))
    numbered = number_rows(d, newest_first(), "position")
    return numbered.select("position", *PUBLIC_USER_COLUMNS,
                           F.lit("available").alias("status"), F.lit(4.5).alias("rating"),
                           F.lit(0).cast("int").alias("total_deliveries"))


def driver_stats(users: DataFrame) -> DataFrame:
    """Count of driver accounts beside the placeholder figures of the stats endpoint."""
    n = users.where(F.col("role") == "driver").agg(F.count(F.lit(1)).alias("total_drivers"))
    zero = F.lit(0).cast("bigint")
    return n.select("total_drivers", F.col("total_drivers").alias("available_drivers"),
                    zero.alias("busy_drivers"), zero.alias("offline_drivers"),
                    zero.alias("total_deliveries"), F.lit(4.5).alias("average_rating"))


def user_stats(users: DataFrame) -> DataFrame:
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count(F.when(F.col("role") == "admin", 1)).alias("admin_users"),
        F.count(F.when(F.col("role") == "driver", 1)).alias("driver_users"),
        F.count(F.when(F.col("role") == "client", 1)).alias("client_users"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_users"),
        F.count(F.when(~F.col("is_active"), 1)).alias("inactive_users"))


def normalized_email(email):
    """Trim surrounding white space (Unicode too) and apply full Unicode lower case."""
    trimmed = F.regexp_replace(email, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(trimmed)


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Normalized emails shared by two or more distinct stored emails."""
    u = users.select("id", "email").where(F.col("email").isNotNull())
    g = (u.groupBy(normalized_email(F.col("email")).alias("normalized_email"))
         .agg(F.count(F.lit(1)).alias("user_count"),
              F.countDistinct("email").alias("_variants"),
              F.sort_array(F.collect_list("id")).alias("user_ids")))
    return g.where(F.col("_variants") >= 2).select("normalized_email", "user_count", "user_ids")


CREATE_ACTIONS = ["POST /auth/register", "POST /users", "POST /drivers"]
UPDATE_ACTIONS = ["PUT /users/profile", "PUT /users/{id}", "PUT /drivers/{id}"]


def account_target(action, actor_id, path_arg):
    """The account an update request changes: the caller for profile updates, else the path id."""
    from waybill.functions.requests import whole_number

    return (F.when(action == "PUT /users/profile", actor_id)
            .when(action.isin(UPDATE_ACTIONS), whole_number(path_arg)))


def email_conflicts(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """(request, stored user) pairs where the request's email is held by another account.

    A creation conflicts with any holder; an update with any holder other than the updated
    account (a request whose target id is unknown conflicts with every holder).
    """
    r = parsed.where((F.col("outcome") == "parsed")
                     & F.col("action").isin(CREATE_ACTIONS + UPDATE_ACTIONS)
                     & (F.col("kinds")["email"] == "string"))
    r = r.select("seq", "action", F.col("fields")["email"].alias("email"),
                 account_target(F.col("action"), F.col("actor_id"), F.col("path_arg"))
                 .alias("_target"))
    u = restrict_to(users, "email", r, "email").select(
        F.col("id").alias("conflicting_user_id"), F.col("email").alias("_email"))
    j = r.join(u, r["email"] == u["_email"], "inner")
    is_update = F.col("action").isin(UPDATE_ACTIONS)
    other = F.col("_target") != F.col("conflicting_user_id")
    keep = ~is_update | F.col("_target").isNull() | other
    return j.where(keep).select("seq", "action", "email", "conflicting_user_id")


def driver_fleet(users: DataFrame, drivers: DataFrame, status: str | None = None) -> DataFrame:
    """Driver accounts with their real profiles; declared defaults when a profile is missing."""
    u = users.where(F.col("role") == "driver").select(F.col("id").alias("user_id"), "name",
                                                        "email")
    d = drivers.select(F.col("id").alias("profile_id"), F.col("user_id").alias("_duid"),
                       "status", "rating", "total_deliveries", "vehicle_type",
                       "current_location")
    j = u.join(d, u["user_id"] == d["_duid"], "left")
    has = F.col("profile_id").isNotNull()
    out = j.select(
        "user_id", "name", "email", "profile_id",
        F.when(has, F.col("status")).otherwise(F.lit("available")).alias("status"),
        F.when(has, F.col("rating")).otherwise(F.lit(0).cast("decimal(3,2)")).alias("rating"),
        F.when(has, F.col("total_deliveries")).otherwise(F.lit(0)).cast("int")
        .alias("total_deliveries"),
        "vehicle_type", "current_location")
    if status is not None:
        out = out.where(F.col("status") == status)
    return out


def driver_fleet_stats(users: DataFrame, drivers: DataFrame) -> DataFrame:
    fleet = driver_fleet(users, drivers)
    has = F.col("profile_id").isNotNull()
    agg = fleet.agg(
        F.count(F.lit(1)).alias("total_drivers"),
        F.count(F.when(F.col("status") == "available", 1)).alias("available_drivers"),
        F.count(F.when(F.col("status") == "busy", 1)).alias("busy_drivers"),
        F.count(F.when(F.col("status") == "offline", 1)).alias("offline_drivers"),
        F.sum(F.col("total_deliveries").cast("bigint")).alias("_td"),
        F.avg(F.when(has, F.col("rating").cast("double"))).alias("average_rating"))
    return agg.select("total_drivers", "available_drivers", "busy_drivers", "offline_drivers",
                      F.coalesce("_td", F.lit(0).cast("bigint")).alias("total_deliveries"),
                      "average_rating")


def unread_notifications(notifications: DataFrame) -> DataFrame:
    n = notifications.select("user_id", "is_read", "created_at").where(
        F.col("user_id").isNotNull() & (F.col("is_read") == F.lit(False)))
    return n.groupBy("user_id").agg(F.count(F.lit(1)).alias("unread"),
                                    F.max("created_at").alias("latest_unread_at"))
