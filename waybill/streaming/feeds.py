"""Structured Streaming jobs over the feeds: quotes, status changes, the request log and the
tracking log.

All four read a table folder as a file stream with its declared schema and survive restarts
through their checkpoint. Each attempt at a micro-batch writes into a folder of its own and is then
published by a marker file; readers take published folders only, and a batch is published once.
So results are exactly-once on top of at-least-once execution, and nothing is ever deleted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from waybill import schemas
from waybill.functions.ordering import hour_start
from waybill.operators.pricing import quote_batch
from waybill.operators.shipment_changes import decide_status_changes, log_entries
from waybill.sources.requests import request_ingest
from waybill.sources.tables import table_path

#: So many published folders of one size are merged into one.
MERGE = 10


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, tables_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: a folder of Parquet parts, or a single file read through its
    parent folder with a name filter."""
    path = table_path(tables_dir, table)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def _markers(spark: SparkSession, root: str, *name: str):
    """The path of the markers under ``root``, or of the one called ``name``, and the file system
    that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([root, "_published", *name]))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Run(NamedTuple):
    """A published folder and the first and last micro-batch whose output it holds."""

    first: int
    last: int
    folder: str


def _published(spark: SparkSession, root: str) -> list[Run]:
    """The folders that together hold each published batch under ``root`` once, in order.

    A merged folder stands for the ones it was made of, which stay where they are."""
    path, fs = _markers(spark, root)
    if not fs.exists(path):
        return []
    runs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        first, *last = name.split("-")[:-1]
        runs.append(Run(int(first), int(last[0] if last else first), f"{root}/{name}"))
    chosen: list[Run] = []
    for run in sorted(runs, key=lambda r: (r.first, -r.last)):
        if not chosen or run.last > chosen[-1].last:
            chosen.append(run)
    return chosen


def _publish(spark: SparkSession, root: str, attempt: str) -> None:
    """Make a written attempt visible, in one step: an empty file with its name is created."""
    path, fs = _markers(spark, root, attempt)
    fs.createNewFile(path)


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Everything published so far under ``root``, or by the batches ``before`` one of them."""
    folders = [run.folder for run in _published(spark, root)
               if before is None or run.last < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def merge_batches(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Merge published folders so that readers list few of them, however many batches there were.

    As soon as ``MERGE`` neighbouring folders hold equally many batches, to a power of ``MERGE``,
    they are written into one. So there are fewer than ``MERGE`` folders of each size, and a row
    is written again once for each size. The merged folder is published in one step."""
    def size(run: Run) -> int:
        return int(math.log(run.last - run.first + 1, MERGE) + 1e-9)

    while True:
        runs = _published(spark, root)[-MERGE:]
        if len(runs) < MERGE or len({size(run) for run in runs}) > 1:
            return
        merged = f"{runs[0].first:012d}-{runs[-1].last:012d}-{uuid.uuid4().hex}"
        spark.read.schema(schema).parquet(*[run.folder for run in runs]).write.mode(
            "errorifexists").parquet(f"{root}/{merged}")
        _publish(spark, root, merged)


def _run(query_builder, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q.trigger(processingTime="30 seconds")
    return q.start()


def per_batch_writer(outputs: dict[str, str],
                     compute: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """Write each output of a micro-batch once, whatever happens on the way.

    Every attempt writes into a folder of its own, which readers see only once it is published.
    A replayed batch id (after a failure or restart) writes what was not published and leaves the
    rest; nothing is ever deleted or overwritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = {name: root for name, root in outputs.items()
                   if not any(run.first <= batch_id <= run.last for run in _published(spark, root))}
        if not pending:
            return
        results = compute(batch, batch_id)
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex}"
        for name, root in pending.items():
            results[name].write.mode("errorifexists").parquet(f"{root}/{attempt}")
            _publish(spark, root, attempt)
        for name, root in outputs.items():
            merge_batches(spark, root, results[name].schema)
    return write


# --- quotes ----------------------------------------------------------------------------------

QUOTE_SCHEMA = ("seq bigint, outcome string, weight double, zone_id bigint, zone_name string, "
                "price_per_kg double, total_price double")


def quote_stream(spark: SparkSession, requests: DataFrame, zones: DataFrame, output: str,
                 checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Price the quote feed as it arrives: a stateless stream-static join appended to
    ``output``; each input row gives exactly one output row."""
    priced = quote_batch(requests, zones)
    writer = priced.writeStream.format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, trigger_once)


# --- request log -----------------------------------------------------------------------------

def request_ingest_stream(spark: SparkSession, log: DataFrame, parsed_out: str,
                          quarantine_out: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Parse the request log as it arrives; parsed rows and quarantined seqs go to their own
    tables, each batch written once per batch id."""
    def compute(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed, quarantine = request_ingest(batch)
        return {"parsed": parsed, "quarantine": quarantine}

    writer = log.writeStream.foreachBatch(
        per_batch_writer({"parsed": parsed_out, "quarantine": quarantine_out}, compute))
    return _run(writer, checkpoint, trigger_once)


# --- tracking log: hourly hub volume ---------------------------------------------------------

HUB_COUNT_SCHEMA = "location string, window_start timestamp_ntz, events bigint"


def hub_volume_stream(spark: SparkSession, updates: DataFrame, output: str, checkpoint: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Hourly event counts per location. Each micro-batch appends its partial counts per
    (location, event hour); a late scan lands in its event hour because counts are keyed by
    event time, not arrival, and nothing is dropped. The totals are the sum of the partials
    (:func:`hub_volume_totals`), so no state store grows with the number of hours."""
    def compute(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counts = (batch.where(F.col("timestamp").isNotNull())
                  .groupBy("location", hour_start(F.col("timestamp")).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("events")))
        return {"counts": counts}

    writer = updates.select("location", "timestamp").writeStream.foreachBatch(
        per_batch_writer({"counts": output}, compute))
    return _run(writer, checkpoint, trigger_once)


def hub_volume_totals(spark: SparkSession, output: str) -> DataFrame:
    partial = read_batches(spark, output, HUB_COUNT_SCHEMA)
    return partial.groupBy("location", "window_start").agg(F.sum("events").alias("events"))


# --- status feed -----------------------------------------------------------------------------

WINNER_SCHEMA = "shipment_id bigint, ts timestamp_ntz, seq bigint, status string"
REJECT_SCHEMA = "seq bigint, reason string"
# One row per micro-batch: the highest log id handed out so far.
MARK_SCHEMA = "high_water bigint"


def _log_schema() -> T.StructType:
    return T.StructType(list(schemas.TABLES["tracking_updates"].fields)
                        + [T.StructField("seq", T.LongType())])


def status_stream(spark: SparkSession, changes: DataFrame, shipments: DataFrame,
                  updates: DataFrame, state_dir: str, checkpoint: str,
                  trigger_once: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Keep the event log and current status up to date from the status feed.

    Per micro-batch: messages whose seq an earlier batch already decided are dropped (so a
    redelivery is never logged twice), the rest are validated as in the batch job, accepted
    ones are logged with ids above everything logged so far, and the batch's latest accepted
    change per shipment (greatest ts, then seq) is recorded. The current snapshot combines
    the stored shipments with the greatest recorded change of each (:func:`status_snapshot`),
    so the final state equals the batch job's whatever the batch boundaries, and a late change
    never replaces a newer status.

    Redelivered messages are looked up in what earlier batches wrote. With a ``watermark``, such as
    ``"3 days"``, Spark's state store remembers the messages of that time instead, and no old
    output is read. A message received longer ago than that before the newest one then counts as
    redelivered: choose a time longer than the feed ever falls behind.
    """
    if watermark:
        # a watermark needs a time with a zone
        changes = changes.withColumn("arrived", F.col("received_at").cast("timestamp")).withWatermark(
            "arrived", watermark).dropDuplicatesWithinWatermark(["seq"]).drop("arrived")
    roots = {name: f"{state_dir}/{name}" for name in ("log", "rejected", "winners", "marks")}
    base_high_water = updates.agg(F.max("id")).first()[0] or 0

    def earlier(name: str, schema, batch_id: int) -> DataFrame:
        """What batches before ``batch_id`` wrote (a replayed batch must not see its own
        earlier attempt)."""
        return read_batches(spark, roots[name], schema, before=batch_id)

    def compute(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        if watermark:
            return decide(batch, batch_id)
        batch = batch.persist()
        lo, hi = batch.agg(F.min("seq"), F.max("seq")).first()
        # the feed arrives roughly in seq order, so the range filter lets Parquet statistics
        # skip almost every earlier file when looking for redelivered messages
        in_range = F.col("seq").between(lo, hi) if lo is not None else F.lit(False)
        decided = (earlier("log", _log_schema(), batch_id).select("seq")
                   .unionByName(earlier("rejected", REJECT_SCHEMA, batch_id).select("seq"))
                   .where(in_range))
        return decide(batch.join(decided, "seq", "left_anti"), batch_id)

    def decide(fresh: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        decision = decide_status_changes(fresh, shipments)
        marks = earlier("marks", MARK_SCHEMA, batch_id).agg(F.max("high_water")).first()[0]
        start = max(base_high_water, marks or 0)
        log = log_entries(decision.accepted, start).checkpoint()
        written_high = log.agg(F.max("id")).first()[0]
        mark = spark.createDataFrame([(max(start, written_high or 0),)], MARK_SCHEMA)
        winners = decision.latest.select(F.col("_wid").alias("shipment_id"),
                                         F.col("_wts").alias("ts"), F.col("_wseq").alias("seq"),
                                         F.col("_wstatus").alias("status"))
        rejects = decision.outcomes.where(F.col("outcome") != "accepted").select(
            "seq", F.col("outcome").alias("reason"))
        return {"log": log, "rejected": rejects, "winners": winners, "marks": mark}

    def release(batch: DataFrame, batch_id: int) -> None:
        per_batch_writer(roots, compute)(batch, batch_id)
        batch.unpersist()

    writer = changes.writeStream.foreachBatch(release)
    return _run(writer, checkpoint, trigger_once)


def status_snapshot(spark: SparkSession, shipments: DataFrame, state_dir: str) -> DataFrame:
    """The shipments table as the status feed has moved it so far."""
    from waybill.operators.shipment_changes import apply_latest_status

    winners = read_batches(spark, f"{state_dir}/winners", WINNER_SCHEMA)
    best = (winners.groupBy("shipment_id").agg(F.max(F.struct("ts", "seq", "status")).alias("_w"))
            .select(F.col("shipment_id").alias("_wid"), F.col("_w.ts").alias("_wts"),
                    F.col("_w.seq").alias("_wseq"), F.col("_w.status").alias("_wstatus")))
    return apply_latest_status(shipments, best)


def status_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/log", _log_schema())


def status_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/rejected", REJECT_SCHEMA)
