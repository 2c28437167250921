"""Request jobs compared with plain one-at-a-time versions on the test tables."""

from __future__ import annotations

import pytest

from tests import brute
from waybill.operators import account_changes, profiles, shipment_changes, tariffs
from waybill.sources.requests import parse_requests
from waybill.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    from tests.conftest import data_root

    folder = f"{data_root()}/{request.param}"
    names = ["users", "zones", "shipments", "tracking_updates", "customers",
             "customer_addresses", "drivers", "driver_ratings", "notifications", "api_requests"]
    t = load_tables(spark, folder, names)
    return t, parse_requests(t["api_requests"])


def rows(df, *cols):
    return [r.asDict() for r in df.select(*cols).collect()]


def requests_of(t, *actions):
    return [r for r in rows(t["api_requests"], "seq", "actor_id", "actor_role", "action",
                            "path_arg", "body", "received_at") if r["action"] in actions]


def test_zones_create(data):
    t, parsed = data
    want = brute.zones_create(rows(t["zones"], "id"), requests_of(t, "POST /zones"))
    got = {r["seq"]: (r["outcome"], r["zone_id"])
           for r in tariffs.zones_create(t["zones"], parsed).report.collect()}
    assert got == want


def test_shipments_create(data):
    t, parsed = data
    want = brute.shipments_create(rows(t["users"], "id"), rows(t["zones"], "id"),
                                  rows(t["shipments"], "id"), requests_of(t, "POST /shipments"))
    result = shipment_changes.shipments_create(t["shipments"], t["tracking_updates"], t["users"],
                                               t["zones"], parsed)
    got = {r["seq"]: (r["outcome"], r["shipment_id"]) for r in result.report.collect()}
    assert got == want


def test_zones_delete(data):
    t, parsed = data
    want = brute.zones_delete(rows(t["zones"], "id"), rows(t["shipments"], "zone_id"),
                              requests_of(t, "DELETE /zones/{id}"))
    got = {r["seq"]: r["outcome"]
           for r in tariffs.zones_delete(t["zones"], t["shipments"], parsed).report.collect()}
    assert got == want


def test_users_register(data):
    t, parsed = data
    want = brute.users_register(rows(t["users"], "id", "email"),
                                requests_of(t, "POST /auth/register", "POST /users",
                                            "POST /drivers"))
    got = {r["seq"]: (r["outcome"], r["user_id"])
           for r in account_changes.users_register(t["users"], parsed).report.collect()}
    assert got == want


def test_users_delete(data):
    t, parsed = data
    want = brute.users_delete(rows(t["users"], "id", "role"),
                              rows(t["shipments"], "customer_id", "driver_id"),
                              rows(t["tracking_updates"], "created_by"),
                              requests_of(t, "DELETE /users/{id}", "DELETE /drivers/{id}"))
    got = {r["seq"]: r["outcome"]
           for r in account_changes.users_delete(t, parsed).report.collect()}
    assert got == want


def test_addresses_add(data):
    t, parsed = data
    want = brute.addresses_add(rows(t["customers"], "id"), rows(t["customer_addresses"], "id"),
                               requests_of(t, "POST /customers/{id}/addresses"))
    got = {r["seq"]: (r["outcome"], r["address_id"])
           for r in profiles.addresses_add(t["customer_addresses"], t["customers"],
                                           parsed).report.collect()}
    assert got == want


def test_ingest_outcomes_match_python_json(data):
    t, parsed = data
    got = {r["seq"]: r["outcome"] for r in parsed.select("seq", "outcome").collect()}
    for r in requests_of(t, *{r["action"] for r in rows(t["api_requests"], "action")}):
        if r["action"].startswith(("GET ", "DELETE ")):
            assert got[r["seq"]] == "no_body"
        else:
            want = "parsed" if brute.parse(r["body"]) is not None else "invalid_json"
            assert got[r["seq"]] == want, r


def test_customers_change(data):
    t, parsed = data
    want = brute.customers_change(
        rows(t["users"], "id"), rows(t["customers"], "id", "user_id"),
        requests_of(t, "POST /customers", "PUT /customers/{id}", "DELETE /customers/{id}"))
    got = {r["seq"]: (r["outcome"], r["customer_id"])
           for r in profiles.customers_change(t, parsed).report.collect()}
    assert got == want


def test_users_update(data):
    t, parsed = data
    want = brute.users_update(
        rows(t["users"], "id", "email", "role"),
        requests_of(t, "PUT /users/profile", "PUT /users/{id}", "PUT /drivers/{id}",
                    "POST /users/change-password", "POST /users/{id}/reset-password"))
    result = account_changes.users_update(t["users"], parsed)
    rejected = {r["seq"]: r["reason"] for r in result.rejected.collect()}
    got = {seq: rejected.get(seq, "accepted") for seq in want}
    assert got == want


def test_validate_requests(data):
    from waybill.operators.requests import validate_requests

    t, parsed = data
    got = {r["seq"]: list(r["failures"]) for r in validate_requests(parsed).collect()}
    want = {}
    for r in requests_of(t, *brute.RULES):
        failures = brute.validate(r["action"], r["body"])
        if failures is not None:
            want[r["seq"]] = failures
    assert got == want


def test_users_upsert(data):
    t, parsed = data
    users = rows(t["users"], "id", "name", "email", "role", "password_hash", "updated_at")
    want = brute.users_upsert(users, requests_of(t, "POST /users"))
    got = {r["id"]: (r["name"], r["email"], r["role"], r["password_hash"], r["updated_at"])
           for r in account_changes.users_upsert(t["users"], parsed).collect()}
    assert got == want


def test_zones_insert_if_absent(data):
    t, parsed = data
    want = brute.zones_insert_if_absent(rows(t["zones"], "id", "name"),
                                        requests_of(t, "POST /zones"))
    got = {r["seq"]: (r["id"], r["name"], r["price_per_kg"])
           for r in tariffs.zones_insert_if_absent(t["zones"], parsed).collect()}
    assert got == want


def test_email_conflicts(data):
    from waybill.operators.accounts import email_conflicts

    t, parsed = data
    creations = ("POST /auth/register", "POST /users", "POST /drivers")
    updates = ("PUT /users/profile", "PUT /users/{id}", "PUT /drivers/{id}")
    holders = rows(t["users"], "id", "email")
    want = set()
    for r in requests_of(t, *creations, *updates):
        p = brute.parse(r["body"])
        if p is None or p[1].get("email") != "string":
            continue
        email = p[0]["email"]
        if r["action"] == "PUT /users/profile":
            target = r["actor_id"]
        elif r["action"] in updates:
            target = brute.whole(r["path_arg"])
        for u in holders:
            if u["email"] == email and (r["action"] in creations or target is None
                                        or u["id"] != target):
                want.add((r["seq"], r["action"], email, u["id"]))
    got = {tuple(r) for r in email_conflicts(parsed, t["users"]).collect()}
    assert got == want


def test_ingest_fields_match_python_json(data):
    t, parsed = data
    got = {r["seq"]: (r["fields"], r["password_length"])
           for r in parsed.where("outcome = 'parsed'").select(
               "seq", "fields", "password_length").collect()}
    for r in requests_of(t, *{x["action"] for x in rows(t["api_requests"], "action")}):
        if r["seq"] not in got:
            continue
        fields, kinds = brute.parse(r["body"])
        have, pw_len = got[r["seq"]]
        assert set(have) == set(fields) - {"password"}
        want_len = len(fields["password"]) if kinds.get("password") == "string" else None
        assert pw_len == want_len
        for key, value in fields.items():
            if key == "password":
                continue
            if kinds[key] == "number":
                assert brute.Decimal(have[key]) == brute.Decimal(str(value))
            elif kinds[key] in ("string", "boolean"):
                assert have[key] == value
            elif kinds[key] == "null":
                assert have[key] is None


def test_zones_update(data):
    t, parsed = data
    want_outcomes, want_zones = brute.zones_update(
        rows(t["zones"], "id", "name", "price_per_kg", "updated_at"),
        requests_of(t, "PUT /zones/{id}"))
    result = tariffs.zones_update(t["zones"], parsed)
    got = {r["seq"]: r["outcome"] for r in result.report.collect()}
    assert got == want_outcomes
    after = {r["id"]: (r["name"], r["price_per_kg"], r["updated_at"])
             for r in result.tables["zones"].collect()}
    assert after == want_zones
