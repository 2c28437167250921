"""Sort orders shared by the list endpoints.

Lists are newest first with NULL timestamps first (a descending sort puts unknown times on
top), ties broken by the larger id so every order is total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_first(ts: str = "created_at", key: str = "id") -> list[Column]:
    return [F.col(ts).desc_nulls_first(), F.col(key).desc()]


def latest_event_order() -> list[Column]:
    """The order in which a parcel's latest tracking update comes first."""
    return [F.col("timestamp").desc_nulls_first(), F.col("id").desc()]


def hour_start(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, on the wall clock (no time-zone shift)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_clock(moment) -> Column:
    """A Python datetime (or ISO text) as a ``timestamp_ntz`` literal, free of any time zone."""
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")
