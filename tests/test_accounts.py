"""Account lookups and driver fleet options on small hand-made tables (names made up)."""

from __future__ import annotations

import decimal

from waybill.operators import accounts
from waybill.schemas import TABLES


def table(spark, name, rows):
    cols = [f.name for f in TABLES[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TABLES[name])


def test_lookup_by_id_and_by_email(spark):
    users = table(spark, "users", [
        {"id": 1, "name": "A", "email": "a@example.com", "password_hash": "h", "role": "admin"},
        {"id": 2, "name": "B", "email": "B@example.com", "password_hash": "h", "role": "client"}])
    ids = spark.createDataFrame([(1,), (9,), (None,), (1,)], "key_id bigint")
    by_id = {r["key_id"]: r["outcome"] for r in accounts.users_lookup(users, ids).collect()}
    assert by_id == {1: "found", 9: "not_found"}
    emails = spark.createDataFrame([("b@example.com",), ("B@example.com",)], "key_email string")
    by_email = {r["key_email"]: (r["outcome"], r["id"])
                for r in accounts.users_lookup(users, emails, by="email").collect()}
    assert by_email == {"b@example.com": ("not_found", None), "B@example.com": ("found", 2)}
    assert "password_hash" not in accounts.users_lookup(users, ids).columns


def test_driver_fleet_defaults_and_status_filter(spark):
    users = table(spark, "users", [
        {"id": i, "name": f"D{i}", "email": f"d{i}@example.com", "password_hash": "h",
         "role": "driver"} for i in (1, 2, 3)] + [
        {"id": 4, "name": "C", "email": "c@example.com", "password_hash": "h", "role": "client"}])
    drivers = table(spark, "drivers", [
        {"id": 10, "user_id": 1, "status": "busy", "rating": decimal.Decimal("4.20"),
         "total_deliveries": 7},
        {"id": 11, "user_id": 2, "status": None},
        {"id": 12, "user_id": 4, "status": "available"}])
    fleet = {r["user_id"]: r for r in accounts.driver_fleet(users, drivers).collect()}
    assert set(fleet) == {1, 2, 3}
    assert fleet[3]["profile_id"] is None and fleet[3]["status"] == "available"
    assert str(fleet[3]["rating"]) == "0.00" and fleet[3]["total_deliveries"] == 0
    assert fleet[2]["status"] is None
    busy = accounts.driver_fleet(users, drivers, status="busy").collect()
    assert [r["user_id"] for r in busy] == [1]
    stats = accounts.driver_fleet_stats(users, drivers).first()
    assert (stats["total_drivers"], stats["available_drivers"], stats["busy_drivers"]) == (3, 1, 1)
    assert stats["total_deliveries"] == 7
    assert abs(stats["average_rating"] - 4.2) < 1e-9
