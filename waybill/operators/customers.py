"""Customer reports: spend per account, the customer overview, status counts and top spenders.

``shipments.customer_id`` names a **user**, not a customer profile, so spend is aggregated per
user id and joined to profiles on ``customers.user_id``. The aggregate is computed before the
join (one row per shipping account), which keeps the join small and lets the shuffle on the fact
table carry partial aggregates only. A hot account (one user owning a large share of the
parcels) is absorbed by the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.plans.numbering import number_rows_within
from waybill.operators.pricing import priced_shipments

OVERVIEW_PROFILE_COLUMNS = [
    "id", "user_id", "company_name", "contact_person", "phone", "alternate_phone", "website",
    "tax_id", "business_type", "status", "credit_limit", "payment_terms", "notes", "created_at",
    "updated_at",
]


def customer_spend(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """Per shipping account: priced shipment count, exact spend and latest booking time."""
    priced = priced_shipments(
        shipments.select("customer_id", "zone_id", "weight", "created_at")
        .where(F.col("customer_id").isNotNull()), zones)
    return priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("value").alias("total_spent"),
        F.max("created_at").alias("last_shipment"))


def customer_overview(customers: DataFrame, users: DataFrame, shipments: DataFrame,
                      zones: DataFrame, status: str | None = None,
                      business_type: str | None = None, ordered: bool = True) -> DataFrame:
    """Every customer profile whose account exists, with account name and email and spend.

    Optional ``status`` and ``business_type`` filters compare exact text and are ANDed. A
    customer with no priced shipment has 0 shipments, 0 spend and a null last shipment.
    """
    c = customers.select(*OVERVIEW_PROFILE_COLUMNS)
    if status is not None:
        c = c.where(F.col("status") == status)
    if business_type is not None:
        c = c.where(F.col("business_type") == business_type)
    u = users.select(F.col("id").alias("_uid"), "name", "email")
    spend = customer_spend(shipments, zones)
    joined = (c.join(u, c["user_id"] == u["_uid"], "inner")
              .join(spend, F.col("user_id") == spend["customer_id"], "left"))
    out = joined.select(
        *OVERVIEW_PROFILE_COLUMNS, "name", "email",
        F.coalesce(F.col("total_shipments"), F.lit(0).cast("bigint")).alias("total_shipments"),
        F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(31,4)")).alias("total_spent"),
        F.col("last_shipment"))
    return newest_first(out) if ordered else out


def newest_first(overview: DataFrame) -> DataFrame:
    """The overview in its report order."""
    return overview.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())


def customer_status_counts(customers: DataFrame) -> DataFrame:
    """One row: all customers, and those whose status is exactly active or inactive."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("status") == "active", 1)).alias("active_customers"),
        F.count(F.when(F.col("status") == "inactive", 1)).alias("inactive_customers"))


def customer_stats(customers: DataFrame, shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """The stats endpoint: status counts beside revenue figures, as one row.

    Customers and priced shipments are stacked into one input and reduced by a single
    aggregation, so the two one-row results never need to be joined.
    """
    c = customers.select(F.lit(True).alias("_is_customer"), "status",
                         F.lit(None).cast("decimal(21,4)").alias("value"))
    s = priced_shipments(shipments.select("weight", "zone_id"), zones).select(
        F.lit(False).alias("_is_customer"), F.lit(None).cast("string").alias("status"), "value")
    is_c, is_s = F.col("_is_customer"), ~F.col("_is_customer")
    agg = c.unionByName(s).agg(
        F.count(F.when(is_c, 1)).alias("total_customers"),
        F.count(F.when(is_c & (F.col("status") == "active"), 1)).alias("active_customers"),
        F.count(F.when(is_c & (F.col("status") == "inactive"), 1)).alias("inactive_customers"),
        F.sum("value").alias("_sum"), F.count(F.when(is_s, 1)).alias("_n"))
    return agg.select(
        "total_customers", "active_customers", "inactive_customers",
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(31,4)")).alias("total_revenue"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
         .otherwise(F.lit(0.0)).alias("average_order_value"))


def top_customers(overview: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` overview rows with the largest spend, ties to the smaller customer id.

    ``orderBy().limit(k)`` plans as a distributed top-k; only ``k`` rows reach the final task.
    """
    top = overview.orderBy(F.col("total_spent").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("total_spent").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", "id", "user_id", "company_name", "name", "email",
                         "total_shipments", "total_spent", "last_shipment")


def customer_with_addresses(customers: DataFrame, users: DataFrame, addresses: DataFrame,
                            ids: list[int] | None = None) -> DataFrame:
    """Each customer of the overview with its addresses ascending by address id."""
    c = customers.select("id", "user_id", "company_name")
    a = addresses.select(
        "customer_id", "id", "type", "label", "address_line1", "city", "state_province",
        "postal_code", "country", "is_default")
    if ids is not None:
        c = c.where(F.col("id").isin(ids))
        a = a.where(F.col("customer_id").isin(ids))
    u = users.select(F.col("id").alias("_uid"), "name", "email")
    base = c.join(u, c["user_id"] == u["_uid"], "inner").drop("_uid")
    addr_struct = F.struct("id", "type", "label", "address_line1", "city", "state_province",
                           "postal_code", "country", "is_default")
    lists = (a.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.sort_array(F.collect_list(addr_struct)).alias("addresses")))
    empty = F.array().cast(lists.schema["addresses"].dataType)
    return (base.join(lists, base["id"] == lists["customer_id"], "left")
            .select("id", "company_name", "name", "email",
                    F.coalesce(F.col("addresses"), empty).alias("addresses")))


def credit_exposure(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per customer: its pending shipments, their actual or else estimated cost, and what is left
    of its credit limit (null without one). Customers of one account each show all of it."""
    unpaid = shipments.where("payment_status = 'pending' and customer_id is not null").groupBy(
        F.col("customer_id").alias("_account")).agg(
        F.count(F.lit(1)).alias("unpaid_shipments"),
        F.sum(F.coalesce("actual_cost", "estimated_cost")).cast("decimal(20,2)").alias("owed"))
    owed = F.coalesce("owed", F.lit(0).cast("decimal(20,2)"))
    return customers.select("id", "user_id", "credit_limit").join(
        unpaid, F.col("user_id") == F.col("_account"), "left").select(
        "id", "user_id", F.coalesce("unpaid_shipments", F.lit(0).cast("bigint"))
        .alias("unpaid_shipments"), owed.alias("outstanding"), "credit_limit",
        (F.col("credit_limit") - owed).cast("decimal(20,2)").alias("available"))


def customer_shipments(customers: DataFrame, users: DataFrame,
                       shipments: DataFrame) -> DataFrame:
    """One row per shipment of each overview customer, numbered newest first within the customer.

    A customer of any size is spread over many rows and tasks."""
    u = users.select(F.col("id").alias("_uid"))
    base = customers.join(u, customers["user_id"] == u["_uid"], "left_semi").select(
        F.col("id").alias("customer_id"), "user_id")
    s = shipments.select(F.col("id").alias("shipment_id"), "tracking_number", "status", "weight",
                         "zone_id", "created_at", F.col("customer_id").alias("_account"))
    joined = s.join(base, F.col("_account") == F.col("user_id")).drop("_account", "user_id")
    return number_rows_within(
        joined, ["customer_id"],
        [F.col("created_at").desc_nulls_first(), F.col("shipment_id").desc()], "position")


def customer_shipment_history(customers: DataFrame, users: DataFrame, shipments: DataFrame,
                              zones: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Each overview customer with every shipment (newest first) and its spend as a struct.

    Filter to the requested ids first where possible: one customer's array holds all of its
    shipments. For bulk use the flat shipment lists are the better tool.
    """
    c = customers.select("id", "user_id")
    if ids is not None:
        c = c.where(F.col("id").isin(ids))
    u = users.select(F.col("id").alias("_uid"))
    base = c.join(u, c["user_id"] == u["_uid"], "left_semi")
    s = shipments.select("id", "tracking_number", "status", "weight", "zone_id", "customer_id",
                         "created_at").where(F.col("customer_id").isNotNull())
    s = s.join(base.select(F.col("user_id").alias("customer_id")).distinct(),
               "customer_id", "left_semi")
    # sort key: created_at descending with nulls first, then id descending
    item = F.struct(
        F.col("created_at").isNull().alias("_k0"), F.col("created_at").alias("_k1"),
        F.col("id").alias("_k2"),
        F.struct("id", "tracking_number", "status", "weight", "zone_id", "created_at")
         .alias("v"))
    lists = (s.groupBy("customer_id")
             .agg(F.sort_array(F.collect_list(item), asc=False).alias("_items"))
             .select("customer_id", F.transform("_items", lambda x: x["v"]).alias("shipments")))
    spend = customer_spend(s, zones).withColumnRenamed("customer_id", "_cid")
    empty = F.array().cast(lists.schema["shipments"].dataType)
    out = (base.join(lists, base["user_id"] == lists["customer_id"], "left")
           .join(spend, F.col("user_id") == spend["_cid"], "left"))
    return out.select(
        "id", "user_id", F.coalesce(F.col("shipments"), empty).alias("shipments"),
        F.struct(
            F.coalesce(F.col("total_shipments"), F.lit(0).cast("bigint")).alias("total_shipments"),
            F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(31,4)")).alias("total_spent"),
            F.col("last_shipment").alias("last_shipment")).alias("stats"))
