"""Request-log ingest, field validation and access decisions on small hand-made logs.

All request bodies, emails and hashes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waybill.operators import requests as rq
from waybill.schemas import TABLES
from waybill.sources.requests import parse_requests, request_ingest

T0 = dt.datetime(2025, 12, 1, 10, 0, 0)


def log(spark, rows):
    full = [(seq, T0, actor, role, action, arg, body)
            for seq, actor, role, action, arg, body in rows]
    return spark.createDataFrame(full, TABLES["api_requests"])


def by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def test_ingest_outcomes_and_fields(spark):
    rows = [
        (1, 5, "client", "POST /shipments", None,
         '{"Origin": "A", "destination": "B", "weight": 1.5, "zone_id": 2}'),
        (2, 5, "client", "POST /shipments", None, '{"origin": "A", "dest'),   # truncated
        (3, 5, "client", "POST /shipments", None, '{"origin": "A"} trailing'),
        (4, 5, "client", "POST /shipments", None, ""),
        (5, 5, "client", "POST /shipments", None, None),
        (6, 5, "client", "POST /shipments", None, "[1, 2]"),
        (7, None, None, "GET /zones", None, None),
        (8, None, None, "POST /auth/register", None,
         '{"name": "Caf\\u00e9", "email": "a@b.example", "password": "secret1", "n": {"k": 1},'
         ' "flag": true, "gone": null, "Name": "Later"}'),
        (9, 1, "admin", "DELETE /zones/{id}", "3", None),
        (10, None, None, "POST /auth/register", None, '{"password": 123456}'),
    ]
    out = by_seq(parse_requests(log(spark, rows)))
    assert out[1]["outcome"] == "parsed"
    assert out[1]["fields"]["origin"] == "A" and out[1]["fields"]["weight"] == "1.5"
    for seq in (2, 3, 4, 5, 6):
        assert out[seq]["outcome"] == "invalid_json" and out[seq]["fields"] is None
    assert out[7]["outcome"] == "no_body" and out[9]["outcome"] == "no_body"
    f8 = out[8]["fields"]
    assert f8["name"] == "Later"            # later of two keys equal in lower case wins
    assert "password" not in f8 and out[8]["password_length"] == 7
    assert f8["n"] == '{"k":1}' and f8["flag"] == "true" and f8["gone"] is None
    assert out[10]["password_length"] is None
    parsed, quarantine = request_ingest(log(spark, rows))
    assert sorted(r["seq"] for r in quarantine.collect()) == [2, 3, 4, 5, 6]
    assert "password" not in " ".join(str(r) for r in parsed.collect()).lower().replace(
        "password_length", "")


def test_validation_first_failed_rule_per_field(spark):
    rows = [
        (1, 5, "client", "POST /shipments", None,
         '{"origin": "", "destination": "B", "weight": -1, "zone_id": 999}'),
        (2, 5, "client", "POST /shipments", None,
         '{"origin": " ", "destination": "B", "weight": 0, "zone_id": 0}'),
        (3, None, None, "POST /auth/register", None,
         '{"name": "N", "email": "invalid-email", "password": "abc", "role": "Client"}'),
        (4, None, None, "POST /auth/register", None,
         '{"name": "N", "email": "n@example.com", "password": "abcdef", "role": "client"}'),
        (5, 1, "admin", "PUT /drivers/{id}", "7",
         '{"name": "D", "email": "d@example.com", "status": "suspended"}'),
    ]
    out = by_seq(rq.validate_requests(parse_requests(log(spark, rows))))
    assert out[1]["failures"] == ["origin:required", "weight:gt"]
    assert out[2]["failures"] == ["zone_id:required", "weight:required"]
    assert out[3]["failures"] == ["email:email", "password:min", "role:oneof"]
    assert out[4]["valid"] and out[4]["failures"] == []
    assert out[5]["failures"] == ["status:oneof"]


def test_access_decisions(spark):
    rows = [
        (1, None, None, "GET /shipments", None, None),
        (2, 9, "client", "POST /zones", None, '{"name": "Z", "price_per_kg": 1}'),
        (3, None, None, "POST /quote", None, '{"weight": 1, "zone_id": 1}'),
        (4, 1, "admin", "DELETE /users/{id}", "4", None),
        (5, 9, "driver", "GET /unknown", None, None),
        (6, None, None, "GET /unknown", None, None),
    ]
    out = {r["seq"]: r["decision"] for r in rq.authorize_requests(log(spark, rows)).collect()}
    assert out == {1: "unauthorized", 2: "forbidden", 3: "allowed", 4: "allowed",
                   5: "allowed", 6: "unauthorized"}


def test_tracking_number_screen(spark):
    nums = ["GEXzzzzzzzz", "GEX123456é", "gex00000001", "GEX1234567é", None, "GEX0000000"]
    rows = [(i, None, None, "GET /shipments/{tracking_number}", n, None)
            for i, n in enumerate(nums)]
    out = {r["seq"]: r["valid"] for r in rq.tracking_numbers_screen(log(spark, rows)).collect()}
    assert out == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_ingest_matches_on_odd_log(spark, odd):
    from waybill import jobs

    df = jobs.request_ingest(spark, odd)
    raw = spark.read.parquet(f"{odd}/api_requests.parquet")
    assert df.count() == raw.count()
    assert df.where(F.col("outcome") == "invalid_json").count() > 0
