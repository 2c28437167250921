"""Change jobs on small hand-made tables: a booking walk-through and edge cases.

Every name, email, hash and body below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waybill.operators import account_changes, profiles, quality, shipment_changes, tariffs
from waybill.operators.customers import customer_stats
from waybill.operators.pricing import quote_batch
from waybill.schemas import TABLES
from waybill.sources.requests import parse_requests
from waybill.sources.tables import SchemaMismatch, table_scan

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def table(spark, name, rows):
    cols = [f.name for f in TABLES[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TABLES[name])


def requests(spark, rows):
    """rows: (seq, actor_id, actor_role, action, path_arg, body as dict or text)."""
    out = []
    for seq, actor, role, action, arg, body in rows:
        text = json.dumps(body) if isinstance(body, dict) else body
        out.append({"seq": seq, "received_at": T0 + dt.timedelta(minutes=seq), "actor_id": actor,
                    "actor_role": role, "action": action, "path_arg": arg, "body": text})
    return parse_requests(table(spark, "api_requests", out))


def outcomes(df, key="seq"):
    return {r[key]: r["outcome"] for r in df.collect()}


@pytest.fixture()
def zones(spark):
    prices = [("Local Express", "3.50"), ("Regional Express", "5.00"),
              ("National Express", "8.50"), ("International Express", "15.00"),
              ("Same Day Delivery", "12.00")]
    import decimal
    return table(spark, "zones", [
        {"id": i + 1, "name": n, "price_per_kg": decimal.Decimal(p), "is_active": True,
         "created_at": T0, "updated_at": T0} for i, (n, p) in enumerate(prices)])


@pytest.fixture()
def admin(spark):
    return table(spark, "users", [
        {"id": 1, "name": "Admin", "email": "admin@example.com", "password_hash": "h",
         "role": "admin", "is_active": True, "created_at": T0, "updated_at": T0}])


def test_registration_cases(spark, admin):
    reg = "POST /auth/register"
    reqs = requests(spark, [
        (1, None, None, reg, None, {"name": "Test User", "email": "test@example.com",
                                    "password": "password123", "role": "client",
                                    "password_hash": "h1"}),
        (2, None, None, reg, None, {"name": "Bad", "email": "invalid-email",
                                    "password": "password123", "role": "client",
                                    "password_hash": "h2"}),
        (3, None, None, reg, None, {"name": "Test User 2", "email": "test@example.com",
                                    "password": "password123", "role": "client",
                                    "password_hash": "h3"}),
        (4, None, None, reg, None, {"name": "A", "email": "a@example.com", "password": "secret1",
                                    "role": "client", "password_hash": "h4"}),
        (5, None, None, reg, None, {"name": "B", "email": "A@example.com", "password": "secret1",
                                    "role": "client", "password_hash": "h5"}),
        (6, None, None, reg, None, {"name": "C", "email": "c@example.com", "password": "secret1",
                                    "role": "admin", "password_hash": "h6"}),
        (7, 9, "client", "POST /drivers", None, {"name": "D", "email": "d@example.com",
                                                  "password": "secret1", "password_hash": "h7"}),
        (8, 1, "admin", "POST /drivers", None, {"name": "D", "email": "d@example.com",
                                                 "password": "secret1", "password_hash": "h8"}),
        (9, None, None, "POST /users", None, {"name": "E", "email": "e@example.com",
                                              "password": "secret1", "role": "client",
                                              "password_hash": "h9"}),
    ])
    result = account_changes.users_register(admin, reqs)
    got = outcomes(result.report)
    assert got == {1: "accepted", 2: "invalid", 3: "conflict", 4: "accepted", 5: "accepted",
                   6: "forbidden", 7: "forbidden", 8: "accepted", 9: "unauthorized"}
    ids = {r["seq"]: r["user_id"] for r in result.report.collect()}
    assert [ids[s] for s in (1, 4, 5, 8)] == [2, 3, 4, 5]
    assert {r["role"] for r in result.report.where("seq = 8").collect()} == {"driver"}
    assert result.tables["users_appended"].count() == 4


def test_quotes_and_zone_creation(spark, zones, admin):
    q = table(spark, "quote_requests", [
        {"seq": 1, "weight": 2.5, "zone_id": 1, "received_at": T0},
        {"seq": 2, "weight": 1.1, "zone_id": 1, "received_at": T0},
        {"seq": 3, "weight": 0.0, "zone_id": 999, "received_at": T0},
        {"seq": 4, "weight": 1.0, "zone_id": 999, "received_at": T0},
        {"seq": 5, "weight": 0.004, "zone_id": -1, "received_at": T0},
    ])
    got = {r["seq"]: r for r in quote_batch(q, zones).collect()}
    assert got[1]["total_price"] == 8.75
    assert got[2]["total_price"] == 3.8500000000000005
    assert got[3]["outcome"] == "invalid" and got[4]["outcome"] == "not_found"
    assert got[5]["outcome"] == "not_found"
    reqs = requests(spark, [
        (1, 1, "admin", "POST /zones", None, {"name": "Premium Express", "price_per_kg": 20.00}),
        (2, 1, "admin", "POST /zones", None, {"name": "Odd", "price_per_kg": 3.255}),
        (3, 1, "admin", "POST /zones", None, '{"name": "Str", "price_per_kg": "4.00"}'),
        (4, 7, "client", "POST /zones", None, {"name": "X", "price_per_kg": 1}),
        (5, 1, "admin", "POST /zones", None, {"name": "Huge", "price_per_kg": 1e12}),
    ])
    result = tariffs.zones_create(zones, reqs)
    rep = {r["seq"]: r for r in result.report.collect()}
    assert rep[1]["zone_id"] == 6 and str(rep[1]["price_per_kg"]) == "20.00"
    assert str(rep[2]["price_per_kg"]) == "3.26" and rep[2]["zone_id"] == 7
    assert rep[3]["outcome"] == "invalid_json" and rep[4]["outcome"] == "forbidden"
    assert rep[5]["outcome"] == "constraint"


def test_booking_status_and_revenue_walkthrough(spark, zones, admin):
    users = table(spark, "users", [
        {"id": 1, "name": "Admin", "email": "admin@example.com", "password_hash": "h",
         "role": "admin"},
        {"id": 2, "name": "Client", "email": "client@example.com", "password_hash": "h",
         "role": "client"}])
    shipments = table(spark, "shipments", [])
    updates = table(spark, "tracking_updates", [])
    post = "POST /shipments"
    reqs = requests(spark, [
        (1, 2, "client", post, None, {"origin": "Mumbai", "destination": "Delhi", "weight": 3.5,
                                      "zone_id": 2}),
        (2, 2, "client", post, None, {"origin": "", "destination": "X", "weight": -1,
                                      "zone_id": 999}),
        (3, 2, "client", post, None, {"origin": "Bangalore", "destination": "Chennai",
                                      "weight": 1.2, "zone_id": 1}),
        (4, 2, "client", post, None, {"origin": "A", "destination": "B", "weight": 0.004,
                                      "zone_id": 1}),
        (5, 2, "client", post, None, {"origin": "A", "destination": "B", "weight": 1e8,
                                      "zone_id": 1}),
        (6, None, None, post, None, {"origin": "A", "destination": "B", "weight": 1,
                                     "zone_id": 1}),
        (7, 2, "client", post, None, {"origin": "A", "destination": "B", "weight": 1,
                                      "zone_id": 999}),
    ])
    created = shipment_changes.shipments_create(shipments, updates, users, zones, reqs)
    assert outcomes(created.report) == {1: "accepted", 2: "invalid", 3: "accepted",
                                        4: "accepted", 5: "constraint", 6: "unauthorized",
                                        7: "constraint"}
    new_ships = shipments.unionByName(created.tables["shipments_appended"])
    stored = {r["id"]: r for r in new_ships.collect()}
    assert sorted(stored) == [1, 2, 3]
    assert str(stored[3]["weight"]) == "0.00" and stored[1]["status"] == "pending"
    assert stored[1]["customer_id"] == 2 and stored[1]["driver_id"] is None
    assert len({r["tracking_number"] for r in stored.values()}) == 3
    log = created.tables["tracking_updates_appended"].collect()
    assert sorted((r["shipment_id"], r["status"], r["location"]) for r in log) == [
        (1, "pending", "Mumbai"), (2, "pending", "Bangalore"), (3, "pending", "A")]

    # zone 1 becomes 4.00: revenue = 3.5 x 5.00 + 1.2 x 4.00 + 0.00 x 4.00 = 22.30
    upd = requests(spark, [(10, 1, "admin", "PUT /zones/{id}", "1",
                            {"name": "Local Express Premium", "price_per_kg": 4.00})])
    new_zones = tariffs.zones_update(zones, upd).tables["zones"]
    stats = customer_stats(table(spark, "customers", []), new_ships, new_zones).first()
    assert str(stats["total_revenue"]) == "22.3000"
    assert abs(stats["average_order_value"] - 22.30 / 3) < 1e-9

    changes = table(spark, "status_changes", [
        {"seq": 1, "shipment_id": 1, "status": "delivered", "ts": T0 + dt.timedelta(days=1),
         "received_at": T0},
        {"seq": 2, "shipment_id": 1, "status": "pending", "ts": T0 + dt.timedelta(days=2),
         "received_at": T0},
        {"seq": 3, "shipment_id": 2, "status": "a", "ts": T0 + dt.timedelta(days=1),
         "received_at": T0},
        {"seq": 4, "shipment_id": 2, "status": "b", "ts": T0 + dt.timedelta(days=1),
         "received_at": T0},
        {"seq": 5, "shipment_id": 99, "status": "x", "ts": T0, "received_at": T0},
        {"seq": 6, "shipment_id": 3, "status": "", "ts": T0, "received_at": T0},
        {"seq": 6, "shipment_id": 3, "status": "", "ts": T0, "received_at": T0},
    ])
    applied = shipment_changes.status_apply(new_ships, created.tables["tracking_updates_appended"],
                                            changes)
    snap = {r["id"]: r["status"] for r in applied.report.collect()}
    assert snap[1] == "pending" and snap[2] == "b" and snap[3] == "pending"
    assert applied.tables["tracking_updates_appended"].count() == 4
    assert {r["seq"]: r["reason"] for r in applied.rejected.collect()} == {5: "constraint",
                                                                           6: "invalid"}


def test_delete_cascade_and_constraint(spark):
    users = table(spark, "users", [
        {"id": i, "name": f"U{i}", "email": f"u{i}@example.com", "password_hash": "h",
         "role": r} for i, r in [(1, "admin"), (2, "client"), (3, "client"), (4, "driver")]])
    customers = table(spark, "customers", [
        {"id": 10, "user_id": 3, "company_name": "C", "contact_person": "P", "phone": "1"}])
    addresses = table(spark, "customer_addresses", [
        {"id": 100, "customer_id": 10, "type": "both", "label": "L", "address_line1": "A",
         "city": "C", "country": "K"}])
    shipments = table(spark, "shipments", [
        {"id": 1, "tracking_number": "GEX00000001", "origin": "A", "destination": "B",
         "weight": None, "customer_id": 2}])
    tabs = {"users": users, "customers": customers, "customer_addresses": addresses,
            "drivers": table(spark, "drivers", []), "shipments": shipments,
            "tracking_updates": table(spark, "tracking_updates", []),
            "driver_ratings": table(spark, "driver_ratings", []),
            "notifications": table(spark, "notifications", [])}
    reqs = requests(spark, [
        (1, 1, "admin", "DELETE /users/{id}", "2", None),
        (2, 1, "admin", "DELETE /users/{id}", "3", None),
        (3, 1, "admin", "DELETE /users/{id}", "1", None),
        (4, 1, "admin", "DELETE /drivers/{id}", "2", None),
        (5, 1, "admin", "DELETE /users/{id}", "3", None),
        (6, 2, "client", "DELETE /users/{id}", "4", None),
        (7, 1, "admin", "DELETE /users/{id}", "x", None),
    ])
    result = account_changes.users_delete(tabs, reqs)
    assert outcomes(result.report) == {1: "constraint", 2: "deleted", 3: "self_delete",
                                       4: "not_found", 5: "not_found", 6: "forbidden",
                                       7: "invalid"}
    assert result.tables["customers"].count() == 0
    assert result.tables["customer_addresses"].count() == 0
    assert sorted(r["id"] for r in result.tables["users"].collect()) == [1, 2, 4]


def test_email_swap_conflicts(spark):
    users = table(spark, "users", [
        {"id": 1, "name": "Admin", "email": "admin@example.com", "password_hash": "h",
         "role": "admin"},
        {"id": 2, "name": "A", "email": "a@example.com", "password_hash": "h", "role": "client"},
        {"id": 3, "name": "B", "email": "b@example.com", "password_hash": "h", "role": "client"}])
    reqs = requests(spark, [
        (1, 2, "client", "PUT /users/profile", None, {"name": "A", "email": "b@example.com"}),
        (2, 3, "client", "PUT /users/profile", None, {"name": "B", "email": "a@example.com"}),
        (3, 1, "admin", "PUT /users/{id}", "2", {"name": "A2", "email": "a@example.com",
                                                  "role": "driver"}),
        (4, 1, "admin", "PUT /users/{id}", "77", {"name": "Z", "email": "z@example.com",
                                                   "role": "client"}),
        (5, 3, "client", "POST /users/change-password", None, {"password_hash": "new"}),
    ])
    result = account_changes.users_update(users, reqs)
    rej = {r["seq"]: r["reason"] for r in result.rejected.collect()}
    assert rej == {1: "conflict", 2: "conflict", 4: "not_found"}
    after = {r["id"]: r for r in result.report.collect()}
    assert after[2]["name"] == "A2" and after[2]["role"] == "driver"
    assert after[3]["password_hash"] == "new" and after[3]["email"] == "b@example.com"


def test_upsert_changes_only_hash(spark):
    users = table(spark, "users", [
        {"id": 1, "name": "Admin", "email": "admin@example.com", "password_hash": "old",
         "role": "admin", "updated_at": T0}])
    reqs = requests(spark, [
        (1, 1, "admin", "POST /users", None, {"name": "New Name", "email": "admin@example.com",
                                              "password_hash": "new", "role": "client"}),
        (2, 1, "admin", "POST /users", None, {"name": "N", "email": "n@example.com",
                                              "password_hash": "h1", "role": "client"}),
        (3, 1, "admin", "POST /users", None, {"name": "N2", "email": "n@example.com",
                                              "password_hash": "h2", "role": "driver"}),
    ])
    out = {r["id"]: r for r in account_changes.users_upsert(users, reqs).collect()}
    assert out[1]["name"] == "Admin" and out[1]["role"] == "admin"
    assert out[1]["password_hash"] == "new"
    assert out[2]["name"] == "N" and out[2]["password_hash"] == "h2" and out[2]["role"] == "client"


def test_backfills_are_idempotent(spark):
    users = table(spark, "users", [
        {"id": 1, "name": "Big Client", "email": "a@example.com", "password_hash": "h",
         "role": "client", "phone": "123"},
        {"id": 2, "name": "Shop", "email": "b@example.com", "password_hash": "h",
         "role": "client", "phone": ""},
        {"id": 3, "name": "Van", "email": "c@example.com", "password_hash": "h",
         "role": "driver"}])
    customers = table(spark, "customers", [])
    report, rows = profiles.customers_backfill(users, customers, T0)
    got = {r["user_id"]: r for r in report.collect()}
    assert got[1]["company_name"] == "Big Client Corporation" and got[1]["id"] == 1
    assert got[2]["outcome"] == "invalid" and got[2]["id"] is None
    again, more = profiles.customers_backfill(users, customers.unionByName(rows), T0)
    assert more.count() == 0
    assert {r["outcome"] for r in again.collect()} == {"invalid"}
    drivers = profiles.drivers_backfill(users, table(spark, "drivers", []), T0)
    assert [(r["user_id"], r["status"], str(r["rating"])) for r in drivers.collect()] == [
        (3, "available", "0.00")]
    assert profiles.drivers_backfill(users, drivers, T0).count() == 0
    details = spark.createDataFrame(
        [(1, "1 Main St", "Town", None, None, "Land")],
        "customer_id bigint, address_line1 string, city string, state_province string, "
        "postal_code string, country string")
    rep, new_addr = profiles.addresses_backfill(rows, table(spark, "customer_addresses", []),
                                                details, T0)
    assert [(r["customer_id"], r["label"], r["type"]) for r in new_addr.collect()] == [
        (1, "Head Office", "both")]


def test_insert_if_absent_keeps_stored_and_first(spark, zones):
    reqs = requests(spark, [
        (1, None, None, "POST /zones", None, {"name": "Local Express", "price_per_kg": 9}),
        (2, None, None, "POST /zones", None, {"name": "New", "price_per_kg": 1.005}),
        (3, None, None, "POST /zones", None, {"name": "New", "price_per_kg": 2}),
        (4, None, None, "POST /zones", None, {"name": "new", "price_per_kg": 2}),
    ])
    kept = {r["seq"]: (r["id"], r["name"], str(r["price_per_kg"]))
            for r in tariffs.zones_insert_if_absent(zones, reqs).collect()}
    assert kept == {2: (6, "New", "1.01"), 4: (7, "new", "2.00")}


def test_constraint_audit_finds_made_up_breaches(spark):
    users = table(spark, "users", [
        {"id": 1, "name": "A", "email": "x@example.com", "password_hash": "h", "role": "admin"},
        {"id": 2, "name": "B", "email": "x@example.com", "password_hash": "h", "role": "boss"},
        {"id": 2, "name": None, "email": "y@example.com", "password_hash": "h",
         "role": "client"}])
    empty = {n: table(spark, n, []) for n in quality.AUDITED_TABLES}
    empty["users"] = users
    empty["shipments"] = table(spark, "shipments", [
        {"id": 5, "tracking_number": "GEX1", "origin": "A", "destination": "B",
         "weight": None, "estimated_cost": None, "customer_id": 42, "priority": "URGENT"}])
    found = {(r["table_name"], r["id"], r["rule"]) for r in
             quality.constraint_audit(empty).collect()}
    assert found == {
        ("users", 1, "unique:email"), ("users", 2, "unique:email"), ("users", 2, "check:role"),
        ("users", 2, "primary_key"), ("users", 2, "not_null:name"),
        ("shipments", 5, "not_null:weight"), ("shipments", 5, "not_null:estimated_cost"),
        ("shipments", 5, "foreign_key:customer_id"), ("shipments", 5, "check:priority")}
    clean = {n: table(spark, n, []) for n in quality.AUDITED_TABLES}
    assert quality.constraint_audit(clean).count() == 0


def test_constraint_audit_tells_repeated_parents_from_missing_ones(spark):
    t = {n: table(spark, n, []) for n in quality.AUDITED_TABLES}
    t["shipments"] = table(spark, "shipments", [
        {"id": i, "tracking_number": n, "origin": "A", "destination": "B",
         "weight": Decimal(1), "estimated_cost": Decimal(1)}
        for i, n in ((1, "GEX1"), (1, "GEX2"), (2, "GEX3"), (3, "GEX3"))])
    t["tracking_updates"] = table(spark, "tracking_updates", [
        {"id": i, "shipment_id": s, "status": "pending"}
        for i, s in ((1, 1), (2, 2), (3, 4), (4, None), (None, 4))])
    found = sorted((r["table_name"], r["id"] or 0, r["rule"]) for r in
                   quality.constraint_audit(t).collect())
    assert found == [
        ("shipments", 1, "primary_key"), ("shipments", 2, "unique:tracking_number"),
        ("shipments", 3, "unique:tracking_number"), ("tracking_updates", 0, "foreign_key:shipment_id"),
        ("tracking_updates", 0, "primary_key"), ("tracking_updates", 3, "foreign_key:shipment_id")]


def test_constraint_audit_looks_up_no_rows_when_no_value_is_bad(spark):
    t = {n: table(spark, n, []) for n in quality.AUDITED_TABLES}
    t["users"] = table(spark, "users", [{"id": 1, "name": "A", "email": "x@example.com",
                                         "password_hash": "h", "role": "admin"}])
    audit = quality.constraint_audit(t)
    assert "Join" not in audit._jdf.queryExecution().executedPlan().toString()
    assert audit.isEmpty()


def test_conform_fills_defaults_only_for_absent_columns(spark):
    raw = spark.createDataFrame(
        [(1, "GEX1", "A", "B", "2.5", None), (2, "GEX2", "A", "B", "heavy", "low")],
        "id int, tracking_number string, origin string, destination string, weight string, "
        "priority string")
    good, bad = quality.conform_table(raw, "shipments", T0)
    rows = good.collect()
    assert len(rows) == 1 and rows[0]["priority"] is None and rows[0]["status"] == "pending"
    assert rows[0]["created_at"] == T0 and str(rows[0]["estimated_cost"]) == "0.00"
    assert [(r["id"], r["reason"]) for r in bad.collect()] == [(2, "cast:weight")]
    addr = spark.createDataFrame([(1, "x")], "id bigint, state string")
    out, _ = quality.conform_table(addr, "customer_addresses", T0)
    assert out.first()["state_province"] == "x" and out.first()["country"] == "Burkina Faso"


def test_scan_fails_on_missing_column(spark, scratch_dir):
    folder = f"{scratch_dir}/t"
    spark.createDataFrame([(1, 2)], "id bigint, shipment_id bigint").write.parquet(
        f"{folder}/tracking_updates.parquet")
    with pytest.raises(SchemaMismatch):
        table_scan(spark, folder, "tracking_updates")
    assert table_scan(spark, folder, "tracking_updates", ["id", "shipment_id"]).count() == 1


def test_insert_if_absent_by_any_key(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, key string")
    rows = spark.createDataFrame([(10, "b"), (11, "c"), (12, "c"), (13, None), (14, None)],
                                 "seq bigint, key string")
    kept = {r["seq"]: (r["id"], r["key"]) for r in
            tariffs.insert_if_absent(stored, rows, "key").collect()}
    assert kept == {11: (3, "c"), 13: (4, None), 14: (5, None)}


def test_zone_list_orders_names_bytewise(spark, zones):
    from waybill.operators.pricing import zones_list

    extra = table(spark, "zones", [
        {"id": 6, "name": "  Spaced", "price_per_kg": None},
        {"id": 7, "name": "local Express", "price_per_kg": None}])
    got = [r["id"] for r in zones_list(zones.unionByName(extra)).orderBy("position").collect()]
    assert got == [6, 4, 1, 3, 2, 5, 7]


def test_updates_of_one_customer_keep_every_field_sent(spark, sf0001):
    tables = {t: table_scan(spark, sf0001, t) for t in ("users", "customers",
                                                        "customer_addresses")}
    target = tables["customers"].agg(F.min("id")).first()[0]
    base = '"company_name": "C", "contact_person": "P", "phone": "1", "status": "active"'
    rows = [(1, "PUT /customers/{id}", f'{{{base}, "website": "w", "credit_limit": 12.50}}'),
            (2, "PUT /customers/{id}", f'{{{base}, "notes": "n"}}')]
    names = [f.name for f in TABLES["api_requests"].fields]
    data = [{"seq": s, "action": a, "body": b, "path_arg": str(target), "actor_id": 1,
             "actor_role": "admin"} for s, a, b in rows]
    log = spark.createDataFrame([tuple(d.get(c) for c in names) for d in data],
                                TABLES["api_requests"])
    result = profiles.customers_change(tables, parse_requests(log))
    row = result.tables["customers"].where(F.col("id") == target).first()
    assert (row["website"], str(row["credit_limit"]), row["notes"]) == ("w", "12.50", "n")
