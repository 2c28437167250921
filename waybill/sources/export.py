"""JSON-lines export of nested shipment records for downstream consumers.

Each line is one shipment: ``shipment`` (every shipments column), ``tracking_updates`` (every
event column, newest first) and ``zone``. Null fields are left out, an empty timeline is
written as ``[]``, timestamps keep their microseconds, decimals keep their scale and text is
written as UTF-8 without escaping. The files are gzipped: every event repeats its key names, so
plain text takes about ten times the space of the tables. No users column can appear: the record is
built from the shipment, event and zone tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.shipments import timelines
from waybill.plans.sizing import broadcast_if_small

JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def detail_records(shipments: DataFrame, updates: DataFrame, zones: DataFrame) -> DataFrame:
    event_cols = schemas.columns("tracking_updates")
    lines = timelines(updates.select(*event_cols), event_cols)
    s = shipments.select(F.col("id").alias("shipment_id"), "zone_id",
                         F.struct(*[F.col(c) for c in shipments.columns]).alias("shipment"))
    z = zones.select(F.col("id").alias("_zid"),
                     F.struct(*[F.col(c) for c in zones.columns]).alias("zone"))
    empty = F.array().cast(lines.schema["tracking_updates"].dataType)
    out = (s.join(lines, "shipment_id", "left")
           .join(broadcast_if_small(z), F.col("zone_id") == F.col("_zid"), "left"))
    return out.select("shipment_id", "shipment",
                      F.coalesce(F.col("tracking_updates"), empty).alias("tracking_updates"),
                      "zone")


def json_lines(records: DataFrame) -> DataFrame:
    body = F.struct("shipment", "tracking_updates", "zone")
    return records.select("shipment_id", F.to_json(body, JSON_OPTIONS).alias("line"))


def write_json_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines as gzipped text files under ``folder``; return (shipment_id, line) read back."""
    # the repeated key names are found at any level, and the fastest costs least beside the JSON
    (lines.select("line").write.mode("errorifexists").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(folder))
    back = spark.read.text(folder).select(F.col("value").alias("line"))
    return back.select(F.get_json_object("line", "$.shipment.id").cast("bigint")
                       .alias("shipment_id"), "line")
