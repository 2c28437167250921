"""Dense id allocation for appended rows.

New rows take ids above the table's current maximum (its high-water mark) in a stated order,
like a database sequence: the k-th row gets ``high_water + k``. Numbering uses the distributed
row numbering of :mod:`waybill.plans.numbering`, so no single task sees every row and the ids
do not depend on how the input is partitioned. Callers that keep a saved high-water mark pass
it in, so that a deleted top id is never handed out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.plans.numbering import number_rows


def high_water(table: DataFrame, column: str = "id") -> int:
    """The largest non-null ``column`` value, or 0 for an empty table (one small aggregate)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: list[Column], start_after: int,
               name: str = "id") -> DataFrame:
    """Give ``rows`` ids ``start_after + 1``, ``+ 2``, ... in ``order`` (a total order)."""
    numbered = number_rows(rows, order, "_k")
    return numbered.withColumn(name, F.lit(start_after).cast("bigint") + F.col("_k")).drop("_k")
