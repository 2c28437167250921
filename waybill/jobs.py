"""Runnable jobs: each reads the tables under a folder and runs one operator with its defaults.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``. It scans only the tables
and columns its operator needs (the declared schema is enforced by the scan), runs the
operator, and, where the job's purpose is to produce a table, writes that table into a fresh
folder under the session's output root and returns it read back from storage.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.ordering import wall_clock
from waybill.functions.requests import whole_number
from waybill.operators import account_changes
from waybill.operators import accounts as accounts_ops
from waybill.operators import approx as approx_ops
from waybill.operators import customers as customers_ops
from waybill.operators import demand as demand_ops
from waybill.operators import eta as eta_ops
from waybill.operators import history as history_ops
from waybill.operators import keys as keys_ops
from waybill.operators import pricing as pricing_ops
from waybill.operators import profiles as profiles_ops
from waybill.operators import quality as quality_ops
from waybill.operators import request_log
from waybill.operators import requests as requests_ops
from waybill.operators import seeds as seeds_ops
from waybill.operators import shipment_changes
from waybill.operators import shipments as shipments_ops
from waybill.operators import tariffs as tariffs_ops
from waybill.operators.outcomes import row_with_defaults
from waybill.sources import export as export_ops
from waybill.sources import requests as ingest
from waybill.sources.releases import TableSet
from waybill.sources.tables import (load_tables, local_default_dirs, new_output_path,
                                    table_path, write_table)
from waybill.sources.tables import table_scan as scan_table
from waybill.streaming import feeds


def _prepare(spark: SparkSession) -> None:
    local_default_dirs(spark)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    _prepare(spark)
    return load_tables(spark, tables_dir, list(names))


# The fixed clock of jobs that stamp rows with "now", so reruns give the same rows.
DEFAULT_NOW = _dt.datetime(2024, 2, 1, 0, 0, 0)
# The day for which the work list of late parcels is made.
WORK_DAY = _dt.datetime(2026, 1, 1, 0, 0, 0)
# The first day of the volume forecast.
FORECAST_DAY = _dt.date(2025, 12, 1)


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent outputs by concurrent Spark jobs (the scheduler shares the cluster
    between them) rather than one after another; return each read back."""
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        written = {name: pool.submit(write_table, df, spark, name)
                   for name, df in outputs.items()}
        return {name: future.result() for name, future in written.items()}


def _write_change(spark: SparkSession, name: str, result) -> DataFrame:
    """Write a change job's new tables and rejects beside its report; return the report."""
    outputs = {**{f"{name}/{table}": df for table, df in result.tables.items()},
               f"{name}/rejected": result.rejected, f"{name}/report": result.report}
    return _write_all(spark, outputs)[f"{name}/report"]


def _write_snapshot(spark: SparkSession, name: str, result, table: str) -> DataFrame:
    """Write a change job's new tables and rejects, where the report only shows columns of the
    new ``table``: it is read from what was written instead of being computed again."""
    outputs = {**{f"{name}/{t}": df for t, df in result.tables.items()},
               f"{name}/rejected": result.rejected}
    return _write_all(spark, outputs)[f"{name}/{table}"].select(*result.report.columns)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    return ingest.parse_requests(log)


# --- customers and revenue ---------------------------------------------------------------

def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer profile with its account's name and email, shipment count, spend at
    current tariffs and last shipment time; written as a table, newest customers first."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "customers", "users", "shipments", "zones")
    report = customers_ops.customer_overview(t["customers"], t["users"], t["shipments"],
                                             t["zones"], ordered=False)
    return customers_ops.newest_first(write_table(report, spark, "customer_overview"))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipping account: priced shipments, their value at current tariffs and the latest
    booking time."""
    t = _tables(spark, tables_dir, "shipments", "zones")
    return customers_ops.customer_spend(t["shipments"], t["zones"])


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer statistics as one row: counts by status beside total revenue and average
    order value; written as a table."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "customers", "shipments", "zones")
    return write_table(customers_ops.customer_stats(t["customers"], t["shipments"], t["zones"]),
                       spark, "customer_stats")


def customer_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all customers and those exactly 'active' or 'inactive'."""
    t = _tables(spark, tables_dir, "customers")
    return customers_ops.customer_status_counts(t["customers"])


def revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and average order value over all priced shipments."""
    t = _tables(spark, tables_dir, "shipments", "zones")
    return pricing_ops.revenue_stats(t["shipments"], t["zones"])


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers of the overview with the largest spend."""
    t = _tables(spark, tables_dir, "customers", "users", "shipments", "zones")
    overview = customers_ops.customer_overview(t["customers"], t["users"], t["shipments"],
                                               t["zones"], ordered=False)
    return customers_ops.top_customers(overview, 10)


def customer_with_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer of the overview with its addresses as a list."""
    t = _tables(spark, tables_dir, "customers", "users", "customer_addresses")
    return customers_ops.customer_with_addresses(t["customers"], t["users"],
                                                 t["customer_addresses"])


def customer_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipment of every customer of the overview, numbered newest first per customer."""
    t = _tables(spark, tables_dir, "customers", "users", "shipments")
    return customers_ops.customer_shipments(t["customers"], t["users"], t["shipments"])


def credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, what is still unpaid on its shipments, set against its credit limit."""
    t = _tables(spark, tables_dir, "customers", "shipments")
    return customers_ops.credit_exposure(t["customers"], t["shipments"])


def customer_shipment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer of the overview with all its shipments (newest first) and its spend
    figures."""
    t = _tables(spark, tables_dir, "customers", "users", "shipments", "zones")
    return customers_ops.customer_shipment_history(t["customers"], t["users"], t["shipments"],
                                                   t["zones"])


# --- tariffs ---------------------------------------------------------------------------------

def zones_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public tariff list, numbered by name in byte order."""
    return pricing_ops.zones_list(_tables(spark, tables_dir, "zones")["zones"])


def quote_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices every quote request of the quote feed: outcome and weight x rate in double
    precision."""
    t = _tables(spark, tables_dir, "quote_requests", "zones")
    return pricing_ops.quote_batch(t["quote_requests"], t["zones"])


def quote_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced quote of a known account with the shipments that followed from it."""
    t = _tables(spark, tables_dir, "quote_requests", "zones", "shipments")
    return demand_ops.quote_conversion(t["quote_requests"], t["zones"], t["shipments"])


def zone_volume_forecast(spark: SparkSession, tables_dir: str,
                         from_day: _dt.date = FORECAST_DAY, days: int = 31) -> DataFrame:
    """How many parcels to expect per zone on each day from ``from_day`` on."""
    t = _tables(spark, tables_dir, "shipments", "zones")
    return demand_ops.zone_volume_forecast(t["shipments"], t["zones"], from_day, days)


def zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments and booked weight per zone, including zone ids that no zone row has any more."""
    t = _tables(spark, tables_dir, "zones", "shipments")
    return pricing_ops.zone_usage(t["zones"], t["shipments"])


def cost_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose stored estimated cost differs from weight x the zone's current rate."""
    t = _tables(spark, tables_dir, "shipments", "zones")
    return pricing_ops.cost_reconciliation(t["shipments"], t["zones"])


def zone_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at current tariffs and shipment count per zone and booking month."""
    t = _tables(spark, tables_dir, "shipments", "zones")
    return pricing_ops.zone_revenue_monthly(t["shipments"], t["zones"])


# --- shipments and tracking ------------------------------------------------------------------

def shipments_visible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list a client account (user 3, a large marketplace client) may see."""
    s = _tables(spark, tables_dir, "shipments")["shipments"]
    return shipments_ops.shipments_visible(s, "client", 3)


def driver_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipments of every driver account, numbered newest first per driver."""
    t = _tables(spark, tables_dir, "users", "shipments")
    ids = t["users"].where(F.col("role") == "driver").select(F.col("id").alias("driver_id"))
    return shipments_ops.driver_shipments(t["shipments"], ids)


def shipment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per shipment with its zone and its whole timeline, newest event first."""
    t = _tables(spark, tables_dir, "shipments", "tracking_updates", "zones")
    return shipments_ops.shipment_detail(t["shipments"], t["tracking_updates"], t["zones"])


def _lookups(api_requests: DataFrame, action: str) -> DataFrame:
    return api_requests.where(F.col("action") == action)


def track_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers the public tracking lookups of the request log: found, not_found or invalid."""
    t = _tables(spark, tables_dir, "api_requests", "shipments", "tracking_updates", "zones")
    lookups = _lookups(t["api_requests"], "GET /shipments/{tracking_number}").select(
        "seq", F.col("path_arg").alias("tracking_number"))
    return shipments_ops.track_shipments(lookups, t["shipments"], t["tracking_updates"],
                                         t["zones"])


def tracking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timelines of the shipments named by tracking-history requests, numbered newest first."""
    t = _tables(spark, tables_dir, "api_requests", "tracking_updates")
    ids = _lookups(t["api_requests"], "GET /shipments/{id}/tracking-history").select(
        whole_number(F.col("path_arg")).alias("shipment_id"))
    return shipments_ops.tracking_history(t["tracking_updates"], ids)


def shipment_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest event and event count of every parcel, from the event log alone."""
    u = _tables(spark, tables_dir, "tracking_updates")["tracking_updates"]
    return shipments_ops.shipment_current_status(u)


def status_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose stored status differs from their latest event's status."""
    t = _tables(spark, tables_dir, "shipments", "tracking_updates")
    return shipments_ops.status_drift_report(t["shipments"], t["tracking_updates"])


def tracking_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of double scans: events equal in parcel, status, place and time."""
    u = _tables(spark, tables_dir, "tracking_updates")["tracking_updates"]
    return shipments_ops.tracking_duplicates(u)


def shipment_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and humidity summary per cold-chain parcel."""
    u = _tables(spark, tables_dir, "tracking_updates")["tracking_updates"]
    return shipments_ops.shipment_sensor_summary(u)


def daily_shipment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments and booked weight per day, zone and priority."""
    return shipments_ops.daily_shipment_volume(
        _tables(spark, tables_dir, "shipments")["shipments"])


def delivery_time_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup-to-delivery hours per zone: count, mean, min, exact median and max."""
    return shipments_ops.delivery_time_by_zone(
        _tables(spark, tables_dir, "shipments")["shipments"])


def delivery_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per month and zone that kept their promised date, and how late the others were."""
    return shipments_ops.delivery_punctuality(_tables(spark, tables_dir, "shipments")["shipments"])


def daily_parcel_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcels stood in each status at the end of each day."""
    return history_ops.daily_parcel_status(
        _tables(spark, tables_dir, "tracking_updates")["tracking_updates"])


def leg_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long parcels take from one place to the next, for every pair of places."""
    return history_ops.leg_times(
        _tables(spark, tables_dir, "tracking_updates")["tracking_updates"])


def overdue_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parcels past their promised date, with how late they are and where last seen."""
    t = _tables(spark, tables_dir, "shipments", "tracking_updates")
    return history_ops.overdue_shipments(t["shipments"], t["tracking_updates"], WORK_DAY)


def sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts that began shipping in a month, how many still ship in each later one."""
    return history_ops.sender_retention(_tables(spark, tables_dir, "shipments")["shipments"])


def payment_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment counts and stored cost totals per payment status and method."""
    return shipments_ops.payment_status_summary(
        _tables(spark, tables_dir, "shipments")["shipments"])


def driver_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver account: shipments assigned and delivered, valid ratings and their mean."""
    t = _tables(spark, tables_dir, "shipments", "driver_ratings")
    return shipments_ops.driver_scorecard(t["shipments"], t["driver_ratings"])


# --- accounts --------------------------------------------------------------------------------

def users_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public columns of every account, numbered newest first."""
    return accounts_ops.users_list(_tables(spark, tables_dir, "users")["users"])


def users_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public profiles of the accounts that sent requests, or not_found."""
    t = _tables(spark, tables_dir, "api_requests", "users")
    keys = t["api_requests"].select(F.col("actor_id").alias("key_id"))
    return accounts_ops.users_lookup(t["users"], keys)


def drivers_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver accounts with the list endpoint's placeholder status, rating and delivery count."""
    return accounts_ops.drivers_list(_tables(spark, tables_dir, "users")["users"])


def driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver account count beside the stats endpoint's placeholder figures."""
    return accounts_ops.driver_stats(_tables(spark, tables_dir, "users")["users"])


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account counts: total, per role, active and inactive."""
    return accounts_ops.user_stats(_tables(spark, tables_dir, "users")["users"])


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails that differ only in case or surrounding spaces yet pass exact matching."""
    return accounts_ops.email_case_collisions(_tables(spark, tables_dir, "users")["users"])


def email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account requests whose email another account already holds."""
    t = _tables(spark, tables_dir, "api_requests", "users")
    return accounts_ops.email_conflicts(ingest.parse_requests(t["api_requests"]), t["users"])


def driver_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver accounts joined to their real profiles, with declared defaults where one is
    missing."""
    t = _tables(spark, tables_dir, "users", "drivers")
    return accounts_ops.driver_fleet(t["users"], t["drivers"])


def driver_fleet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet statistics computed from real driver profiles."""
    t = _tables(spark, tables_dir, "users", "drivers")
    return accounts_ops.driver_fleet_stats(t["users"], t["drivers"])


def unread_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: unread notifications and when the latest one was created."""
    return accounts_ops.unread_notifications(
        _tables(spark, tables_dir, "notifications")["notifications"])


# --- requests --------------------------------------------------------------------------------

def request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the request log; writes parsed requests and a quarantine of malformed bodies."""
    _prepare(spark)
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    parsed, quarantine = ingest.request_ingest(log)
    return _write_all(spark, {"request_quarantine": quarantine,
                              "requests_parsed": parsed})["requests_parsed"]


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed field rule of every parsed request body; writes the valid and the
    rejected requests apart."""
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    checked = write_table(requests_ops.validate_requests(ingest.parse_requests(log)), spark,
                          "validate_requests/report")
    _write_all(spark, {"validate_requests/valid": checked.where("valid"),
                       "validate_requests/rejected": checked.where("not valid")})
    return checked


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access decision of every request from its route and caller."""
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    return requests_ops.authorize_requests(log)


def tracking_numbers_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each public tracking lookup's number has the accepted form."""
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    return requests_ops.tracking_numbers_screen(log)


# --- keys ------------------------------------------------------------------------------------

def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the eight tables of the reset report."""
    names = ["users", "zones", "customers", "customer_addresses", "drivers", "shipments",
             "tracking_updates", "system_settings"]
    _prepare(spark)
    t = load_tables(spark, tables_dir, names, {n: ["id"] for n in names})
    return keys_ops.table_counts(t, names)


def id_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest id of each of the ten tables (1 when empty), to restart id allocation."""
    names = schemas.DOMAIN_TABLES
    _prepare(spark)
    t = load_tables(spark, tables_dir, names, {n: ["id"] for n in names})
    return keys_ops.id_high_water(t, names)


def append_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense new event-log ids for the distinct messages of the status feed; written as a table."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "status_changes", "tracking_updates")
    from waybill.plans.ids import high_water

    changes = t["status_changes"]
    rows = write_table(keys_ops.append_with_ids(changes, high_water(t["tracking_updates"])),
                       spark, "append_with_ids/ids")
    appended = changes.dropDuplicates(["seq"]).join(rows, "seq").select(*row_with_defaults(
        "tracking_updates", {
            "id": F.col("id"), "shipment_id": F.col("shipment_id"), "status": F.col("status"),
            "location": F.col("location"), "timestamp": F.col("ts"),
            "created_by": F.col("actor_id"), "created_at": F.col("received_at")}))
    write_table(appended, spark, "append_with_ids/tracking_updates_appended")
    return rows


def tracking_numbers_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers every shipment from 1 by booking time and formats GEX plus eight digits."""
    return keys_ops.tracking_numbers_sequential(
        _tables(spark, tables_dir, "shipments")["shipments"])


def tracking_numbers_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues a fresh random-looking tracking number to every shipment, unique and unused."""
    _prepare(spark)
    s = _tables(spark, tables_dir, "shipments")["shipments"]
    return keys_ops.tracking_numbers_assign(s.select("id"), s.select("tracking_number"), 0)


# --- changes ---------------------------------------------------------------------------------

def status_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the status feed as one batch; writes the new shipments, the appended log and
    rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "shipments", "tracking_updates", "status_changes")
    result = shipment_changes.status_apply(t["shipments"], t["tracking_updates"],
                                           t["status_changes"])
    return _write_snapshot(spark, "status_apply", result, "shipments")


def stale_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted status changes that did not become current, and why."""
    t = _tables(spark, tables_dir, "shipments", "status_changes")
    return shipment_changes.stale_status_changes(t["shipments"], t["status_changes"])


def shipments_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books the shipments of the request log; writes new parcels, first events and rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "shipments", "tracking_updates", "users", "zones")
    result = shipment_changes.shipments_create(t["shipments"], t["tracking_updates"], t["users"],
                                               t["zones"], _parsed(spark, tables_dir))
    return _write_change(spark, "shipments_create", result)


def zones_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates tariffs from the request log; writes the appended zones and rejects."""
    _prepare(spark)
    z = _tables(spark, tables_dir, "zones")["zones"]
    return _write_change(spark, "zones_create",
                         tariffs_ops.zones_create(z, _parsed(spark, tables_dir)))


def zones_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies tariff updates from the request log; returns and writes the new zones table."""
    _prepare(spark)
    z = _tables(spark, tables_dir, "zones")["zones"]
    result = tariffs_ops.zones_update(z, _parsed(spark, tables_dir))
    written = _write_all(spark, {"zones_update/zones": result.tables["zones"],
                                 "zones_update/rejected": result.rejected,
                                 "zones_update/report": result.report})
    return written["zones_update/zones"].select("id", "name", "price_per_kg", "updated_at")


def zones_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes unused tariffs on request; writes the remaining zones and rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "zones", "shipments")
    result = tariffs_ops.zones_delete(t["zones"], t["shipments"], _parsed(spark, tables_dir))
    return _write_change(spark, "zones_delete", result)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads zones by name with insert-if-absent semantics; writes the kept rows."""
    _prepare(spark)
    z = _tables(spark, tables_dir, "zones")["zones"]
    kept = tariffs_ops.zones_insert_if_absent(z, _parsed(spark, tables_dir))
    kept = write_table(kept, spark, "insert_if_absent/kept")
    rows = kept.select("id", "name", F.lit(None).cast("string").alias("description"),
                       "price_per_kg", F.lit(None).cast("array<string>").alias("countries"),
                       F.lit(True).alias("is_active"),
                       wall_clock(DEFAULT_NOW).alias("created_at"),
                       wall_clock(DEFAULT_NOW).alias("updated_at"))
    write_table(rows, spark, "insert_if_absent/zones_appended")
    return kept


def users_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates accounts from sign-up and admin requests; writes appended users and rejects."""
    _prepare(spark)
    u = _tables(spark, tables_dir, "users")["users"]
    return _write_change(spark, "users_register",
                         account_changes.users_register(u, _parsed(spark, tables_dir)))


def users_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies profile, admin, driver and credential updates; writes the new users table."""
    _prepare(spark)
    u = _tables(spark, tables_dir, "users")["users"]
    return _write_snapshot(spark, "users_update",
                           account_changes.users_update(u, _parsed(spark, tables_dir)), "users")


def users_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts accounts by email from admin create requests; writes the new users table."""
    _prepare(spark)
    u = _tables(spark, tables_dir, "users")["users"]
    new_users = write_table(account_changes.users_upsert(u, _parsed(spark, tables_dir)),
                            spark, "users_upsert/users")
    return new_users.select("id", "name", "email", "role", "password_hash", "updated_at")


def users_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes accounts on request with their cascades; writes the new tables and rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "users", "customers", "customer_addresses", "drivers",
                "shipments", "tracking_updates", "driver_ratings", "notifications")
    return _write_change(spark, "users_delete",
                         account_changes.users_delete(t, _parsed(spark, tables_dir)))


def customers_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates, updates and deletes customer profiles; writes the new tables and rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "users", "customers", "customer_addresses")
    return _write_change(spark, "customers_change",
                         profiles_ops.customers_change(t, _parsed(spark, tables_dir)))


def addresses_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends validated customer addresses; writes the appended rows and rejects."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "customers", "customer_addresses")
    result = profiles_ops.addresses_add(t["customer_addresses"], t["customers"],
                                        _parsed(spark, tables_dir))
    return _write_change(spark, "addresses_add", result)


def customers_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the missing profile of each client account with a phone; reports the rest."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "users", "customers")
    report, rows = profiles_ops.customers_backfill(t["users"], t["customers"], DEFAULT_NOW)
    return _write_all(spark, {"customers_backfill/customers_appended": rows,
                              "customers_backfill/report": report})["customers_backfill/report"]


def addresses_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gives each customer without an address the head office that the register of address
    details knows; reports those it lacks."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "customers", "customer_addresses")
    details = spark.read.parquet(table_path(tables_dir, "address_details"))
    report, rows = profiles_ops.addresses_backfill(t["customers"], t["customer_addresses"],
                                                   details, DEFAULT_NOW)
    return _write_all(spark, {"addresses_backfill/customer_addresses_appended": rows,
                              "addresses_backfill/report": report})["addresses_backfill/report"]


def drivers_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the missing profile of each driver account with declared defaults."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "users", "drivers")
    rows = profiles_ops.drivers_backfill(t["users"], t["drivers"], DEFAULT_NOW)
    rows = write_table(rows, spark, "drivers_backfill/drivers_appended")
    return rows.select("id", "user_id", "status", "rating", "total_deliveries",
                       "successful_deliveries", "hire_date", "created_at")


def seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads listed accounts by email and settings by key where absent; writes the new rows."""
    t = _tables(spark, tables_dir, "users", "system_settings")
    report, rows = seeds_ops.seed_load(
        t["users"], t["system_settings"], *_seed_lists(spark, tables_dir), DEFAULT_NOW)
    return _write_all(spark, {
        "seed_load/users_appended": rows["users"], "seed_load/report": report,
        "seed_load/system_settings": t["system_settings"].unionByName(rows["system_settings"]),
    })["seed_load/report"]


def _seed_lists(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(tables_dir, n)) for n in ("seed_users", "seed_settings")]


def status_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tells the account that ships a parcel of every accepted status change; writes the new
    notifications."""
    t = _tables(spark, tables_dir, "status_changes", "shipments", "users", "notifications")
    rows = write_table(seeds_ops.status_notifications(
        t["status_changes"], t["shipments"], t["users"], t["notifications"]), spark,
        "status_notifications/report")
    write_table(rows.drop("seq"), spark, "status_notifications/notifications_appended")
    return rows


def request_log_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every change request of the log and publishes all changed tables in one step.

    Nothing is published when the changes would break a declared rule that held before."""
    _prepare(spark)
    parsed = write_table(_parsed(spark, tables_dir), spark, "request_log_apply/requests")
    tables = TableSet.at(spark, tables_dir, quality_ops.AUDITED_TABLES)
    before = write_table(quality_ops.constraint_audit(tables), spark, "request_log_apply/audit")
    report, refused = request_log.apply_requests(tables, parsed)
    added = request_log.new_breaches(before, quality_ops.constraint_audit(tables)).limit(5).collect()
    if added:
        raise ValueError(f"the requests would break declared rules, e.g. {added}")
    written = _write_all(spark, {"request_log_apply/report": report,
                                 "request_log_apply/rejected": refused})
    tables.publish(new_output_path(spark, "request_log_apply/tables"))
    return written["request_log_apply/report"]


def database_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets the service up: listed accounts and settings, missing profiles and addresses; publishes
    the five tables in one step and writes their row counts."""
    _prepare(spark)
    grown = ["users", "system_settings", "drivers", "customers", "customer_addresses"]
    tables = TableSet.at(spark, tables_dir, [n for n in grown if n != "system_settings"])
    settings = _tables(spark, tables_dir, "system_settings")["system_settings"]
    tables.change({"system_settings": settings})
    report, rows = seeds_ops.seed_load(tables["users"], tables["system_settings"],
                                       *_seed_lists(spark, tables_dir), DEFAULT_NOW)
    added = report.where("id is not null").select("table_name", "id", F.col("seq").alias("source_id"))
    tables.change({f"{name}_appended": new for name, new in rows.items()})

    def note(table: str, new: DataFrame, source: str) -> None:
        nonlocal added
        new = new.checkpoint()
        tables.change({f"{table}_appended": new})
        added = added.unionByName(new.select(F.lit(table).alias("table_name"), "id",
                                             F.col(source).alias("source_id")))

    note("drivers", profiles_ops.drivers_backfill(tables["users"], tables["drivers"], DEFAULT_NOW),
         "user_id")
    note("customers", profiles_ops.customers_backfill(tables["users"], tables["customers"],
                                                      DEFAULT_NOW)[1], "user_id")
    details = spark.read.parquet(table_path(tables_dir, "address_details"))
    note("customer_addresses", profiles_ops.addresses_backfill(
        tables["customers"], tables["customer_addresses"], details, DEFAULT_NOW)[1], "customer_id")
    written = _write_all(spark, {"database_seed/added": added,
                                 "database_seed/counts": keys_ops.table_counts(tables, grown)})
    tables.publish(new_output_path(spark, "database_seed/tables"))
    return written["database_seed/added"]


# --- quality and scans -----------------------------------------------------------------------

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracking log in its declared types, every row as stored."""
    _prepare(spark)
    return scan_table(spark, tables_dir, "tracking_updates")


def conform_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the shipments table to the canonical columns and types; rejects rows that do not
    fit."""
    _prepare(spark)
    path = f"{tables_dir.rstrip('/')}/shipments.parquet"
    raw = spark.read.parquet(path)
    good, bad = quality_ops.conform_table(raw, "shipments", DEFAULT_NOW)
    good = _write_all(spark, {"conform_table/rejects": bad,
                              "conform_table/shipments": good})["conform_table/shipments"]
    return good.select("id", "tracking_number", "origin", "destination", "weight", "zone_id",
                       "status", "priority", "customer_id", "driver_id", "estimated_cost",
                       "created_at", "updated_at")


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every breach of a declared key, unique, not-null, domain, length or foreign-key rule."""
    _prepare(spark)
    t = _tables(spark, tables_dir, *quality_ops.AUDITED_TABLES)
    return write_table(quality_ops.constraint_audit(t), spark, "constraint_audit")


def status_feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status feed messages delivered more than once."""
    c = _tables(spark, tables_dir, "status_changes")["status_changes"]
    return quality_ops.status_feed_redeliveries(c)


def api_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per route and hour, with anonymous ones and ones with a body."""
    log = _tables(spark, tables_dir, "api_requests")["api_requests"]
    return quality_ops.api_traffic_hourly(log)


# --- approximate reports and the delivery-time model -----------------------------------------

def delivery_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery hours per zone."""
    return approx_ops.delivery_time_quantiles_approx(
        _tables(spark, tables_dir, "shipments")["shipments"])


def daily_active_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sending accounts per booking day."""
    return approx_ops.daily_active_senders_approx(
        _tables(spark, tables_dir, "shipments")["shipments"])


def hub_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest locations of the tracking log."""
    return approx_ops.hub_heavy_hitters_approx(
        _tables(spark, tables_dir, "tracking_updates")["tracking_updates"])


def delivery_eta_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the delivery-time model, saves it with its error report, and writes predictions."""
    _prepare(spark)
    s = _tables(spark, tables_dir, "shipments")["shipments"]
    result = eta_ops.delivery_eta_model(s)
    if result.model is not None:
        result.model.write().save(new_output_path(spark, "delivery_eta_model/model"))
    written = _write_all(spark, {"delivery_eta_model/metrics": result.metrics,
                                 "delivery_eta_model/predictions": result.predictions})
    return written["delivery_eta_model/predictions"]


# --- export ----------------------------------------------------------------------------------

def shipment_detail_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every shipment's nested record as a JSON line and returns the lines."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "shipments", "tracking_updates", "zones")
    records = export_ops.detail_records(t["shipments"], t["tracking_updates"], t["zones"])
    lines = export_ops.json_lines(records)
    folder = new_output_path(spark, "shipment_detail_export")
    return export_ops.write_json_lines(spark, lines, folder)


# --- streams ---------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_output_path(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def quote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices the quote feed as a stream (checkpointed) and returns the appended results."""
    _prepare(spark)
    zones = _tables(spark, tables_dir, "zones")["zones"]
    feed = feeds.read_table_stream(spark, tables_dir, "quote_requests")
    out, ckpt = _stream_dirs(spark, "quote_stream")
    feeds.quote_stream(spark, feed, zones, out, ckpt).awaitTermination()
    return spark.read.schema(feeds.QUOTE_SCHEMA).parquet(out)


def request_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the request log as a stream (checkpointed) and returns the parsed rows."""
    _prepare(spark)
    feed = feeds.read_table_stream(spark, tables_dir, "api_requests")
    root, ckpt = _stream_dirs(spark, "request_ingest_stream")
    parsed_out, quarantine_out = f"{root}/parsed", f"{root}/quarantine"
    feeds.request_ingest_stream(spark, feed, parsed_out, quarantine_out, ckpt).awaitTermination()
    parsed_schema = ingest.request_ingest(feed)[0].schema
    return feeds.read_batches(spark, parsed_out, parsed_schema)


def hub_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts events per location and event hour from the tracking log read as a stream."""
    _prepare(spark)
    feed = feeds.read_table_stream(spark, tables_dir, "tracking_updates")
    out, ckpt = _stream_dirs(spark, "hub_volume_stream")
    feeds.hub_volume_stream(spark, feed, out, ckpt).awaitTermination()
    return feeds.hub_volume_totals(spark, out)


def status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the status feed as a stream (checkpointed) and returns the resulting statuses."""
    _prepare(spark)
    t = _tables(spark, tables_dir, "shipments", "tracking_updates")
    feed = feeds.read_table_stream(spark, tables_dir, "status_changes")
    state, ckpt = _stream_dirs(spark, "status_stream")
    feeds.status_stream(spark, feed, t["shipments"], t["tracking_updates"], state,
                        ckpt).awaitTermination()
    snapshot = feeds.status_snapshot(spark, t["shipments"], state)
    snapshot = write_table(snapshot, spark, "status_stream/shipments")
    return snapshot.select("id", "status", "updated_at")
