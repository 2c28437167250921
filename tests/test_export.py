"""The JSON-lines export parses back to the records it was written from."""

from __future__ import annotations

import json
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from waybill.sources import export
from waybill.sources.tables import table_scan


def test_export_round_trip(spark, odd, scratch_dir):
    s = table_scan(spark, odd, "shipments")
    u = table_scan(spark, odd, "tracking_updates")
    z = table_scan(spark, odd, "zones")
    records = export.detail_records(s, u, z)
    lines = export.write_json_lines(spark, export.json_lines(records),
                                    os.path.join(scratch_dir, "out"))
    by_id = {r["shipment_id"]: r["line"] for r in lines.collect()}
    assert len(by_id) == s.count()
    for rec in records.collect():
        parsed = json.loads(by_id[rec["shipment_id"]], parse_float=Decimal)
        shipment = rec["shipment"].asDict(recursive=True)
        for key, value in shipment.items():
            if value is None:
                assert key not in parsed["shipment"]
            elif isinstance(value, Decimal):
                assert Decimal(str(parsed["shipment"][key])) == value
                assert str(parsed["shipment"][key]) == str(value)  # scale kept
            elif hasattr(value, "isoformat"):
                text = parsed["shipment"][key]
                assert text.replace("T", " ").startswith(value.isoformat(sep=" ")[:19])
                assert len(text) == 26  # microseconds kept
            elif isinstance(value, float):
                assert abs(parsed["shipment"][key] - value) < 1e-9
            elif not isinstance(value, dict):
                assert parsed["shipment"][key] == value
        assert [e["id"] for e in parsed["tracking_updates"]] == [
            e["id"] for e in rec["tracking_updates"]]
        assert "password_hash" not in by_id[rec["shipment_id"]]


def test_files_take_far_less_space_than_the_text(spark, sf0001, scratch_dir):
    tables = [table_scan(spark, sf0001, t) for t in ("shipments", "tracking_updates", "zones")]
    folder = os.path.join(scratch_dir, "out")
    lines = export.write_json_lines(spark, export.json_lines(export.detail_records(*tables)), folder)
    count, text = lines.agg(F.count("line"), F.sum(F.octet_length("line"))).first()
    assert count == tables[0].count()
    assert sum(f.stat().st_size for f in Path(folder).glob("part-*")) < text / 3
