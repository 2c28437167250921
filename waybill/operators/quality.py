"""Data quality: the constraint audit, schema conforming, and feed and traffic checks.

The audit evaluates every declared rule of :mod:`waybill.schemas`. Keys and references to them are
counted together, in their own types, so one shuffle shows both repeated keys and references to rows
that don't exist. Only partial counts are shuffled, so a value repeated on a large share of the rows
(one hub scanner account creating a tenth of all events) never lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.ordering import hour_start, wall_clock
from waybill.plans.sizing import broadcast_if_small

AUDITED_TABLES = ["users", "zones", "customers", "customer_addresses", "drivers", "shipments",
                  "tracking_updates", "driver_ratings", "notifications"]


def _row_rules(table: str, df: DataFrame) -> dict[str, Column]:
    """When a row of ``table`` breaks each of the rules that look at one row alone."""
    rules = {"primary_key": F.col("id").isNull()}
    rules |= {f"not_null:{col}": F.col(col).isNull() for col in schemas.NOT_NULL.get(table, [])}
    rules |= {f"check:{col}": ~F.col(col).isin(allowed)
              for col, allowed in schemas.CHECKS.get(table, {}).items()}
    rules |= {f"check:{col}": ~F.col(col).between(lo, hi)
              for col, (lo, hi) in schemas.RANGES.get(table, {}).items()}
    rules |= {f"length:{col}": F.char_length(F.col(col)) > n
              for col, n in schemas.LENGTHS.get(table, {}).items()}
    return {rule: broken for rule, broken in rules.items()
            if rule.partition(":")[2] in ("", *df.columns)}


def _row_breaches(table: str, df: DataFrame) -> DataFrame:
    rules = _row_rules(table, df)
    names = F.array_compact(F.array(*[F.when(broken, F.lit(rule))
                                      for rule, broken in rules.items()]))
    return df.where(reduce(or_, rules.values())).select(
        F.lit(table).alias("table_name"), "id", F.explode(names).alias("rule"))


class KeyRule(NamedTuple):
    """A rule on the values of a column: each stands on one row of ``key`` only, or, for a
    reference, on some row of it."""

    table: str
    name: str
    column: str
    key: str
    refers: bool


def _key_rules(tables: Mapping[str, DataFrame]) -> list[KeyRule]:
    rules = []
    for table in tables:
        rules.append(KeyRule(table, "primary_key", "id", f"{table}.id", False))
        rules += [KeyRule(table, f"unique:{col}", col, f"{table}.{col}", False)
                  for col in schemas.UNIQUE.get(table, [])]
        rules += [KeyRule(table, f"foreign_key:{col}", col, f"{parent}.id", True)
                  for col, parent, _cascade in schemas.FOREIGN_KEYS.get(table, [])
                  if parent in tables]
    return [rule for rule in rules if rule.column in tables[rule.table].columns]


def _values(df: DataFrame, rules: list[KeyRule], **notes: list) -> DataFrame:
    """(id, value) of every value that the rules look at, and what ``notes`` list for its rule."""
    values = df.select("id", F.posexplode(F.array(*[F.col(rule.column) for rule in rules])).alias(
        "_rule", "value")).where(F.col("value").isNotNull())
    return values.select("id", "value", *[F.lit(note)[F.col("_rule")].alias(name)
                                          for name, note in notes.items()])


def _key_breaches(tables: Mapping[str, DataFrame], rules: list[KeyRule]) -> list[DataFrame]:
    """The breaches of rules on columns of one type.

    One shuffle counts how many rows own each value of each key, 0 for a value that is only referred
    to. The rows that hold one of the (few) bad values are then looked up, in tables that can have
    any."""
    keys = sorted({rule.key for rule in rules})
    of_table = {table: [rule for rule in rules if rule.table == table] for table in tables}
    seen = reduce(DataFrame.unionByName, [
        _values(tables[table], own, key=[keys.index(rule.key) for rule in own],
                owned=[int(not rule.refers) for rule in own]).drop("id")
        for table, own in of_table.items() if own])
    bad = seen.groupBy("key", "value").agg(F.sum("owned").alias("owners")).where(
        F.col("owners") != 1).select("key", "value", (F.col("owners") == 0).alias("refers")).checkpoint()
    kinds = {(keys[row["key"]], row["refers"])
             for row in bad.select("key", "refers").distinct().collect()}
    small = broadcast_if_small(bad)
    found = []
    for table, own in of_table.items():
        broken = [rule for rule in own if (rule.key, rule.refers) in kinds]
        if broken:
            held = _values(tables[table], broken, key=[keys.index(rule.key) for rule in broken],
                           refers=[rule.refers for rule in broken],
                           rule=[rule.name for rule in broken])
            found.append(held.join(small, ["key", "value", "refers"], "left_semi").select(
                F.lit(table).alias("table_name"), "id", "rule"))
    return found


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, id, rule) for every breach of a declared rule; clean tables give none.

    Each table is read a fixed number of times: once whole for the rules on single rows, and its key
    columns to count their values and, if some are bad, to find the rows that hold them."""
    tables = {table: tables[table] for table in AUDITED_TABLES}
    by_type: dict[str, list[KeyRule]] = {}
    for rule in _key_rules(tables):
        kind = tables[rule.table].schema[rule.column].dataType.simpleString()
        by_type.setdefault(kind, []).append(rule)
    parts = [_row_breaches(table, df) for table, df in tables.items()]
    for rules in by_type.values():
        parts += _key_breaches(tables, rules)
    return reduce(DataFrame.unionByName, parts).distinct()


def conform_table(df: DataFrame, table: str, now) -> tuple[DataFrame, DataFrame]:
    """(canonical rows, rejects) for a table of any schema variant.

    Renamed columns take their canonical names; every canonical column is cast to its declared
    type with ``try_cast``; an absent column takes its declared default (``now`` for audit
    stamps) or null, while an explicit null stays null. A row with a value that does not fit its
    type is rejected with the failing columns as the reason. Values are not trimmed or re-cased.
    """
    renames = schemas.RENAMES.get(table, {})
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    present = set(df.columns)
    cols: list[Column] = []
    failures: list[Column] = []
    for fld in schemas.TABLES[table].fields:
        if fld.name in present:
            src = F.col(fld.name)
            if df.schema[fld.name].dataType == fld.dataType:
                cast = src
            else:
                cast = src.try_cast(fld.dataType)
                failures.append(F.when(src.isNotNull() & cast.isNull(), F.lit(fld.name)))
            cols.append(cast.alias(fld.name))
        else:
            default = schemas.DEFAULTS.get(table, {}).get(fld.name)
            if default is None:
                value = F.lit(None).cast(fld.dataType)
            elif default == "now":
                value = wall_clock(now).cast(fld.dataType)
            else:
                value = F.expr(default.replace("now", f"timestamp_ntz'{now}'")).cast(fld.dataType)
            cols.append(value.alias(fld.name))
    reason = (F.concat_ws(",", F.array_compact(F.array(*failures))) if failures
              else F.lit(""))
    staged = df.select(*cols, reason.alias("_reason"))
    good = staged.where(F.col("_reason") == "").drop("_reason")
    bad = staged.where(F.col("_reason") != "").select(
        F.col("id").cast("bigint").alias("id") if "id" in present else F.lit(None).alias("id"),
        F.concat(F.lit("cast:"), F.col("_reason")).alias("reason"))
    return good, bad


def status_feed_redeliveries(changes: DataFrame) -> DataFrame:
    """Feed messages (seq) delivered on more than one row."""
    return (changes.select("seq", "shipment_id", "received_at").groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("shipment_id").alias("shipment_id"),
                 F.first("received_at").alias("received_at"))
            .where(F.col("copies") > 1))


def api_traffic_hourly(api_requests: DataFrame) -> DataFrame:
    r = api_requests.select("action", "received_at", "actor_id", "body")
    return (r.groupBy("action", hour_start(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("actor_id").isNull(), 1)).alias("anonymous"),
                 F.count(F.when(F.col("body").isNotNull() & (F.col("body") != ""), 1))
                 .alias("with_body")))
