"""Properties: every request gets exactly one outcome, results do not depend on partitioning,
and changes to clean tables keep them clean."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.operators import account_changes, profiles, quality, shipment_changes, tariffs
from waybill.plans.numbering import number_rows_within
from waybill.schemas import TABLES
from waybill.sources.requests import parse_requests
from waybill.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd_tables(spark):
    from tests.conftest import data_root

    names = ["users", "zones", "shipments", "tracking_updates", "customers",
             "customer_addresses", "drivers", "driver_ratings", "notifications", "api_requests",
             "status_changes"]
    t = load_tables(spark, f"{data_root()}/odd", names)
    return t, parse_requests(t["api_requests"])


def one_outcome_each(report, requests, key="seq"):
    got = [r[key] for r in report.select(key).collect()]
    want = [r["seq"] for r in requests.select("seq").collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("name,actions", [
    ("zones_create", ["POST /zones"]),
    ("zones_delete", ["DELETE /zones/{id}"]),
    ("users_register", ["POST /auth/register", "POST /users", "POST /drivers"]),
    ("users_delete", ["DELETE /users/{id}", "DELETE /drivers/{id}"]),
    ("customers_change", ["POST /customers", "PUT /customers/{id}", "DELETE /customers/{id}"]),
    ("addresses_add", ["POST /customers/{id}/addresses"]),
    ("shipments_create", ["POST /shipments"]),
])
def test_every_request_has_one_outcome(odd_tables, name, actions):
    t, parsed = odd_tables
    run = {
        "zones_create": lambda: tariffs.zones_create(t["zones"], parsed),
        "zones_delete": lambda: tariffs.zones_delete(t["zones"], t["shipments"], parsed),
        "users_register": lambda: account_changes.users_register(t["users"], parsed),
        "users_delete": lambda: account_changes.users_delete(t, parsed),
        "customers_change": lambda: profiles.customers_change(t, parsed),
        "addresses_add": lambda: profiles.addresses_add(t["customer_addresses"], t["customers"],
                                                        parsed),
        "shipments_create": lambda: shipment_changes.shipments_create(
            t["shipments"], t["tracking_updates"], t["users"], t["zones"], parsed),
    }[name]
    result = run()
    requests = t["api_requests"].where(F.col("action").isin(actions))
    one_outcome_each(result.report, requests)
    accepted = result.report.where(~F.col("seq").isin(
        [r["seq"] for r in result.rejected.collect()])).count()
    assert accepted + result.rejected.count() == requests.count()


def test_status_changes_one_outcome_per_message(odd_tables):
    t, _ = odd_tables
    result = shipment_changes.status_apply(t["shipments"], t["tracking_updates"],
                                           t["status_changes"])
    messages = t["status_changes"].select("seq").distinct().count()
    logged = result.tables["tracking_updates_appended"].count()
    assert logged + result.rejected.count() == messages
    assert result.report.count() == t["shipments"].count()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_group_numbering_ignores_partitioning(spark, pairs, parts):
    rows = [(g if g else None, k, i) for i, (g, k) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g int, k int, i int").repartition(parts)
    order = [F.col("k").desc(), F.col("i").asc()]
    got = {r["i"]: r["n"] for r in number_rows_within(df, ["g"], order, "n", parts).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: n for n, r in enumerate(members, 1)})
    assert got == want


def test_booking_into_clean_tables_keeps_them_clean(spark):
    t0 = dt.datetime(2024, 1, 1)

    def table(name, rows):
        cols = [f.name for f in TABLES[name].fields]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TABLES[name])

    import decimal
    users = table("users", [{"id": 1, "name": "A", "email": "a@example.com",
                             "password_hash": "h", "role": "client"}])
    zones = table("zones", [{"id": 1, "name": "Z", "price_per_kg": decimal.Decimal("2.00")}])
    shipments = table("shipments", [])
    updates = table("tracking_updates", [])
    # made-up booking requests for the test
    bodies = ['{"origin": "A", "destination": "B", "weight": 1.5, "zone_id": 1}'] * 5
    api = table("api_requests", [{"seq": i, "received_at": t0, "actor_id": 1,
                                  "actor_role": "client", "action": "POST /shipments",
                                  "body": b} for i, b in enumerate(bodies)])
    result = shipment_changes.shipments_create(shipments, updates, users, zones,
                                               parse_requests(api))
    new_ships = shipments.unionByName(result.tables["shipments_appended"])
    new_log = updates.unionByName(result.tables["tracking_updates_appended"])
    empty = {n: table(n, []) for n in quality.AUDITED_TABLES}
    empty.update({"users": users, "zones": zones, "shipments": new_ships,
                  "tracking_updates": new_log})
    assert new_ships.count() == 5
    assert quality.constraint_audit(empty).count() == 0
