"""Ingest of the raw API request log.

Each row of the log names a route template (``action``), the caller, the path argument and a
JSON body. Ingest parses the body once into ``fields`` (lower-cased key to text) and ``kinds``
(lower-cased key to JSON kind) so that every downstream job checks the same parse. A password
never enters ``fields``: only its length in characters survives, as ``password_length``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R

INGEST_COLUMNS = ["seq", "action", "actor_id", "actor_role", "path_arg", "received_at",
                  "outcome", "fields", "password_length"]


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """The request log with ``outcome``, ``fields``, ``kinds`` and ``password_length``.

    ``no_body`` for GET and DELETE routes; ``invalid_json`` for a body that is null, empty or not
    exactly one complete JSON object; otherwise ``parsed``.
    """
    no_body = F.col("action").startswith("GET ") | F.col("action").startswith("DELETE ")
    body = R.parsed_body(F.col("body"))
    staged = api_requests.select(
        "seq", "action", "actor_id", "actor_role", "path_arg", "received_at",
        F.when(no_body, None).otherwise(body).alias("_v"), no_body.alias("_no_body"))
    staged = staged.select("*", F.col("_v.fields").alias("_f"), F.col("_v.kinds").alias("_k"))
    outcome = (F.when(F.col("_no_body"), "no_body")
               .when(F.col("_v").isNull(), "invalid_json").otherwise("parsed"))
    pw_len = F.when(F.col("_k")["password"] == "string",
                    F.char_length(F.col("_f")["password"])).cast("int")
    return staged.select(
        "seq", "action", "actor_id", "actor_role", "path_arg", "received_at",
        outcome.alias("outcome"),
        F.map_filter("_f", lambda k, v: k != "password").alias("fields"),
        pw_len.alias("password_length"),
        F.map_filter("_k", lambda k, v: k != "password").alias("kinds"))


def request_ingest(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed requests, quarantine of ``invalid_json`` rows with ``seq`` and ``reason``)."""
    parsed = parse_requests(api_requests)
    out = parsed.select(*INGEST_COLUMNS)
    quarantine = parsed.where(F.col("outcome") == "invalid_json").select(
        "seq", F.lit("invalid_json").alias("reason"))
    return out, quarantine


def requests_for(parsed: DataFrame, *actions: str) -> DataFrame:
    """The parsed requests of the given route templates."""
    return parsed.where(F.col("action").isin(list(actions)))
