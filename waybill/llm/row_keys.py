"""Keys that tell rows apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.tables import write_table

ROW_KEY = "_row_key"


def with_row_key(rows: DataFrame) -> DataFrame:
    """The rows with a number of their own each. The numbers hold once the result is written;
    computing it again may give others."""
    return rows.withColumn(ROW_KEY, F.monotonically_increasing_id())


def number_rows(rows: DataFrame) -> DataFrame:
    """The rows as a written table in which each has a number of its own."""
    return write_table(with_row_key(rows), rows.sparkSession, "numbered-rows")


def one_row(key: str, id_column: str, keep: str) -> Column:
    """Aggregate: the key of one row with the ``smallest`` or ``largest`` id of a group; of any
    row where all ids are null."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    best = F.min_by if keep == "smallest" else F.max_by
    return F.coalesce(best(key, id_column), F.min(key))
