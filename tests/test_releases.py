"""Tables change together: what readers see before, during and after a run of changes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from waybill.operators.quality import AUDITED_TABLES
from waybill.operators.request_log import apply_requests
from waybill.schemas import TABLES
from waybill.sources.releases import ReleaseConflict, TableSet
from waybill.sources.requests import parse_requests


def test_readers_see_the_old_tables_until_the_new_ones_are_published(spark, sf0001, scratch_dir):
    first = TableSet.at(spark, sf0001, ["users", "zones"])
    with pytest.raises(FileNotFoundError):
        TableSet.released(spark, scratch_dir)
    assert first.publish(scratch_dir) == 1
    users, zones = first["users"].count(), first["zones"].count()

    run = TableSet.released(spark, scratch_dir)
    run.change({"users_appended": run["users"].limit(3), "zones": run["zones"].limit(2)})
    # a run that stops here has published nothing
    seen = TableSet.released(spark, scratch_dir)
    assert (seen["users"].count(), seen["zones"].count()) == (users, zones)

    late = TableSet.released(spark, scratch_dir)
    assert run.publish(scratch_dir) == 2
    # whoever looked up the tables before goes on reading the old ones
    assert (seen["users"].count(), seen["zones"].count()) == (users, zones)
    now = TableSet.released(spark, scratch_dir)
    assert (now["users"].count(), now["zones"].count()) == (users + 3, 2)
    with pytest.raises(ReleaseConflict):
        late.publish(scratch_dir)


def test_each_step_works_on_what_the_one_before_left(spark, sf0001):
    tables = TableSet.at(spark, sf0001, AUDITED_TABLES)
    user = tables["users"].agg(F.max("id")).first()[0] + 1
    parcel = tables["shipments"].agg(F.max("id")).first()[0] + 1
    zone = tables["zones"].agg(F.min("id")).first()[0]
    # requests and credentials made up for the test
    sent = [
        (1, user, "client", "PUT /shipments/{id}/status", str(parcel), {"status": "in_transit"}),
        (2, user, "client", "POST /shipments", None,
         {"origin": "A", "destination": "B", "weight": 2.5, "zone_id": zone}),
        (3, 1, "admin", "PUT /users/{id}", str(user),
         {"name": "New Name", "email": "new.name@example.org", "role": "client"}),
        (4, 1, "admin", "POST /users", None,
         {"name": "New", "email": "new@example.org", "password": "secret1",
          "password_hash": "x", "role": "client"}),
        (5, None, None, "PUT /shipments/{id}/status", str(parcel), {"status": "lost"}),
        (6, user, "client", "PUT /shipments/{id}/status", str(parcel + 1), {"status": "lost"}),
        (7, user, "client", "PUT /shipments/{id}/status", "x", {"status": "lost"}),
        (8, user, "client", "PUT /shipments/{id}/status", str(parcel), {"status": ""}),
        (9, user, "client", "GET /zones", None, {}),
    ]
    rows = [(seq, actor, role, action, arg, json.dumps(body)) for seq, actor, role, action, arg, body
            in sent]
    log = spark.createDataFrame(rows, "seq long, actor_id long, actor_role string, action string,"
                                " path_arg string, body string").withColumn(
        "received_at", F.expr("timestamp_ntz'2026-01-01 00:00:00' + make_interval(0,0,0,0,0,seq)"))
    report, refused = apply_requests(tables, parse_requests(log.select(
        [f.name for f in TABLES["api_requests"].fields])))
    assert {r["seq"]: r["outcome"] for r in report.collect()} == {
        1: "accepted", 2: "accepted", 3: "accepted", 4: "accepted", 5: "unauthorized",
        6: "constraint", 7: "invalid", 8: "invalid"}
    assert {r["seq"] for r in refused.collect()} == {5, 6, 7, 8}
    assert tables["users"].where(F.col("id") == user).first()["name"] == "New Name"
    booked = tables["shipments"].where(F.col("id") == parcel).collect()
    # the status was asked for before the booking, so the booking's time stands
    assert [(r["customer_id"], r["status"]) for r in booked] == [(user, "pending")]
    events = tables["tracking_updates"].where(F.col("shipment_id") == parcel).collect()
    assert sorted(r["status"] for r in events) == ["in_transit", "pending"]
