"""What change operators share: their result shape, first-failure outcomes and new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas


@dataclass
class ChangeResult:
    """What a change job produces: a per-request report, new tables and the rejects.

    ``tables`` maps a table name to its next full snapshot, or ``<table>_appended`` to the
    rows to append to it: an insert-only change never rewrites the table it grows.
    """

    report: DataFrame
    tables: dict[str, DataFrame]
    rejected: DataFrame


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first true check, or null when every check passes."""
    expr = None
    for cond, reason in reversed(checks):
        c = F.coalesce(cond, F.lit(False))
        this = F.when(c, F.lit(reason))
        expr = this if expr is None else this.otherwise(expr)
    return expr


def rejects(outcomes: DataFrame, accepted: tuple[str, ...]) -> DataFrame:
    return outcomes.where(~F.col("outcome").isin(list(accepted))).select(
        "seq", F.col("outcome").alias("reason"))


def row_with_defaults(table: str, values: dict) -> list[Column]:
    """Columns of a new ``table`` row: ``values`` where given, else the declared default (a
    job's clock for audit stamps is passed in ``values``), else null; all in declared types."""
    out = []
    for fld in schemas.TABLES[table].fields:
        if fld.name in values:
            out.append(values[fld.name].cast(fld.dataType).alias(fld.name))
        else:
            default = schemas.DEFAULTS.get(table, {}).get(fld.name)
            if default is None or default == "now":
                out.append(F.lit(None).cast(fld.dataType).alias(fld.name))
            else:
                out.append(F.expr(default).cast(fld.dataType).alias(fld.name))
    return out
