"""Physical plans: zones are broadcast, filters and column pruning reach the Parquet scan, and
no Python function runs in any job."""

from __future__ import annotations

import pytest

from waybill.operators import customers, pricing, shipments
from waybill.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001, ["customers", "users", "shipments", "zones",
                                      "tracking_updates", "quote_requests"])


def test_pricing_broadcasts_zones_and_prunes_columns(tables):
    t = tables
    plan = plan_text(customers.customer_spend(t["shipments"], t["zones"]))
    assert "BroadcastHashJoin" in plan
    assert "special_instructions" not in plan  # wide text columns are never read


def test_filters_reach_the_scan(tables):
    plan = plan_text(shipments.visible_to(tables["shipments"], "client", 3))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,3)]" in plan


def test_quotes_broadcast_zones(tables):
    plan = plan_text(pricing.quote_batch(tables["quote_requests"], tables["zones"]))
    assert "BroadcastHashJoin" in plan


def operator_frames(t, parsed):
    from waybill.operators import quality, shipment_changes

    applied = shipment_changes.status_apply(t["shipments"], t["tracking_updates"],
                                            t["status_changes"])
    created = shipment_changes.shipments_create(t["shipments"], t["tracking_updates"],
                                                t["users"], t["zones"], parsed)
    return {
        "customer_overview": customers.customer_overview(t["customers"], t["users"],
                                                         t["shipments"], t["zones"]),
        "shipment_detail": shipments.shipment_detail(t["shipments"], t["tracking_updates"],
                                                     t["zones"]),
        "status_apply": applied.tables["shipments"],
        "status_log": applied.tables["tracking_updates_appended"],
        "shipments_create": created.report,
        "request_parse": parsed,
        "constraint_audit": quality.constraint_audit(
            load_tables(t["shipments"].sparkSession, t["_dir"], quality.AUDITED_TABLES)),
        "delivery_time_by_zone": shipments.delivery_time_by_zone(t["shipments"]),
    }


def test_no_python_functions_in_plans(spark, sf0001):
    from waybill.sources.requests import parse_requests

    t = load_tables(spark, sf0001, ["customers", "users", "shipments", "zones",
                                    "tracking_updates", "status_changes", "api_requests"])
    t["_dir"] = sf0001
    for name, df in operator_frames(t, parse_requests(t["api_requests"])).items():
        plan = plan_text(df)
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                       "FlatMapGroupsInPandas"):
            assert marker not in plan, name
