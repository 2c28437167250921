"""Streams equal their batch jobs across several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from waybill.operators.pricing import quote_batch
from waybill.operators.shipment_changes import status_apply
from waybill.sources.requests import request_ingest
from waybill.sources.tables import table_scan
from waybill.streaming import feeds


def split_table(spark, src_dir, table, dst_dir, pieces, order="seq"):
    """Write a table as ``pieces`` Parquet files ordered by ``order`` into a staging folder;
    :func:`run_in_two_starts` copies them into ``dst_dir/<table>.parquet`` as the stream runs."""
    df = table_scan(spark, src_dir, table)
    staging = os.path.join(dst_dir, "staging", table)
    bounded = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    files = []
    for i in range(1, pieces + 1):
        tmp = os.path.join(staging, f"{i:03d}")
        bounded.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        files.append((os.path.join(tmp, part), f"piece-{i:03d}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder)
    return folder, files


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def run_in_two_starts(spark, make_query, staged):
    """Run a stream over the first pieces, stop, then restart it from its checkpoint after the
    remaining pieces arrive."""
    folder, files = staged
    half = len(files) // 2
    for src, name in files[:half]:
        shutil.copy(src, os.path.join(folder, name))
    make_query().awaitTermination()
    for src, name in files[half:]:
        shutil.copy(src, os.path.join(folder, name))
    make_query().awaitTermination()


def test_quote_stream_equals_batch(spark, sf001, scratch_dir):
    staged = split_table(spark, sf001, "quote_requests", scratch_dir, 4)
    zones = table_scan(spark, sf001, "zones")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def start():
        feed = feeds.read_table_stream(spark, scratch_dir, "quote_requests", 1)
        return feeds.quote_stream(spark, feed, zones, out, ckpt)

    run_in_two_starts(spark, start, staged)
    streamed = spark.read.schema(feeds.QUOTE_SCHEMA).parquet(out)
    batch = quote_batch(table_scan(spark, sf001, "quote_requests"), zones)
    assert rows(streamed) == rows(batch)


def test_status_stream_equals_status_apply(spark, odd, scratch_dir):
    staged = split_table(spark, odd, "status_changes", scratch_dir, 5)
    shipments = table_scan(spark, odd, "shipments")
    updates = table_scan(spark, odd, "tracking_updates")
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")

    def start():
        feed = feeds.read_table_stream(spark, scratch_dir, "status_changes", 1)
        return feeds.status_stream(spark, feed, shipments, updates, state, ckpt)

    run_in_two_starts(spark, start, staged)
    batch = status_apply(shipments, updates, table_scan(spark, odd, "status_changes"))
    snap = feeds.status_snapshot(spark, shipments, state).select("id", "status", "updated_at")
    assert rows(snap) == rows(batch.report)
    log = feeds.status_log(spark, state)
    assert log.count() == log.select("seq").distinct().count()
    no_ids = ["shipment_id", "status", "location", "timestamp", "created_by", "created_at"]
    assert rows(log.select(*no_ids)) == rows(
        batch.tables["tracking_updates_appended"].select(*no_ids))
    assert rows(feeds.status_rejects(spark, state)) == rows(batch.rejected)

    # the whole feed delivered again in a later file: nothing is logged or rejected twice
    folder, files = staged
    shutil.copy(files[0][0], os.path.join(folder, "piece-again.parquet"))
    start().awaitTermination()
    again = feeds.status_log(spark, state)
    assert again.count() == log.count()
    assert rows(feeds.status_rejects(spark, state)) == rows(batch.rejected)
    snap_again = feeds.status_snapshot(spark, shipments, state).select("id", "status",
                                                                       "updated_at")
    assert rows(snap_again) == rows(batch.report)


def test_a_batch_replayed_after_a_crash_before_publishing_counts_once(spark, scratch_dir,
                                                                      monkeypatch):
    roots = {name: os.path.join(scratch_dir, name) for name in ("low", "high")}
    write = feeds.per_batch_writer(roots, lambda batch, _: {
        "low": batch.where("id < 2"), "high": batch.where("id >= 2")})
    publish = feeds._publish

    def crash(session, root, attempt):
        if root == roots["high"]:
            raise OSError("the machine is gone")
        publish(session, root, attempt)

    with monkeypatch.context() as broken:
        broken.setattr(feeds, "_publish", crash)
        with pytest.raises(OSError):
            write(spark.range(5), 0)
    assert os.listdir(roots["high"])
    assert feeds.read_batches(spark, roots["high"], "id bigint").count() == 0
    for _ in range(2):
        write(spark.range(5), 0)
        assert feeds.read_batches(spark, roots["low"], "id bigint").count() == 2
        assert feeds.read_batches(spark, roots["high"], "id bigint").count() == 3


def test_many_batches_leave_few_folders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    write = feeds.per_batch_writer({"all": root}, lambda batch, _: {"all": batch})
    for batch_id in range(123):
        write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert [(r.first, r.last) for r in feeds._published(spark, root)] == [
        (0, 99), (100, 109), (110, 119), (120, 120), (121, 121), (122, 122)]
    write(spark.range(5), 57)  # a merged batch, replayed
    got = [r["id"] for r in feeds.read_batches(spark, root, "id bigint").collect()]
    assert sorted(got) == list(range(123))
    assert feeds.read_batches(spark, root, "id bigint", before=121).count() == 121


def test_redeliveries_within_the_watermark_are_dropped_from_state(spark, odd, scratch_dir,
                                                                   monkeypatch):
    staged = split_table(spark, odd, "status_changes", scratch_dir, 4)
    shipments = table_scan(spark, odd, "shipments")
    updates = table_scan(spark, odd, "tracking_updates")
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    read, looked_up = feeds.read_batches, []
    monkeypatch.setattr(feeds, "read_batches", lambda session, root, *rest, **more: (
        looked_up.append(os.path.basename(root)), read(session, root, *rest, **more))[1])

    def start():
        feed = feeds.read_table_stream(spark, scratch_dir, "status_changes", 1)
        return feeds.status_stream(spark, feed, shipments, updates, state, ckpt,
                                   watermark="60 days")

    run_in_two_starts(spark, start, staged)
    folder, files = staged
    shutil.copy(files[0][0], os.path.join(folder, "piece-again.parquet"))
    start().awaitTermination()
    assert set(looked_up) == {"marks"}
    batch = status_apply(shipments, updates, table_scan(spark, odd, "status_changes"))
    log = feeds.status_log(spark, state)
    assert log.count() == log.select("seq").distinct().count()
    assert log.count() == batch.tables["tracking_updates_appended"].count()
    snap = feeds.status_snapshot(spark, shipments, state).select("id", "status", "updated_at")
    assert rows(snap) == rows(batch.report)
    assert rows(feeds.status_rejects(spark, state)) == rows(batch.rejected)


def test_request_ingest_stream_equals_batch(spark, odd, scratch_dir):
    staged = split_table(spark, odd, "api_requests", scratch_dir, 3)
    parsed_out = os.path.join(scratch_dir, "parsed")
    quarantine_out = os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "ckpt")

    def start():
        feed = feeds.read_table_stream(spark, scratch_dir, "api_requests", 1)
        return feeds.request_ingest_stream(spark, feed, parsed_out, quarantine_out, ckpt)

    run_in_two_starts(spark, start, staged)
    parsed, quarantine = request_ingest(table_scan(spark, odd, "api_requests"))
    streamed = feeds.read_batches(spark, parsed_out, parsed.schema)
    key = ["seq", "outcome", "password_length"]
    assert rows(streamed.select(*key)) == rows(parsed.select(*key))
    assert streamed.select("seq").distinct().count() == streamed.count()
    assert rows(feeds.read_batches(spark, quarantine_out, quarantine.schema)) == rows(quarantine)


def test_hub_volume_stream_counts_late_scans_in_event_hour(spark, sf001, scratch_dir):
    staged = split_table(spark, sf001, "tracking_updates", scratch_dir, 4, order="created_at")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def start():
        feed = feeds.read_table_stream(spark, scratch_dir, "tracking_updates", 1)
        return feeds.hub_volume_stream(spark, feed, out, ckpt)

    run_in_two_starts(spark, start, staged)
    got = feeds.hub_volume_totals(spark, out)
    t = table_scan(spark, sf001, "tracking_updates").where(F.col("timestamp").isNotNull())
    want = t.groupBy("location", F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
                     .alias("window_start")).agg(F.count(F.lit(1)).alias("events"))
    assert rows(got) == rows(want)
