"""Running a function over the rows of a DataFrame in Arrow batches, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes; a larger row is a run of its own."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        if part.nbytes > 2 * limit and part.num_rows > 1:
            half = part.num_rows // 2
            yield from slices(part.slice(0, half), limit)
            yield from slices(part.slice(half), limit)
        else:
            yield part


def map_slices(df: DataFrame, schema: str | T.StructType,
               start: Callable[[], Callable[[pa.RecordBatch], Iterable | None]]) -> DataFrame:
    """Apply a function to every slice of ``df``'s rows.

    ``start`` runs once per task and returns the function, which gets a record batch and returns
    the columns of the result in schema order (or None for no rows). A lost task is simply run
    again: functions keep nothing outside their task but caches.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                columns = work(part)
                if columns is not None:
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, (pa.Array, pa.ChunkedArray))
                         else pa.array(c, type=f.type) for c, f in zip(columns, arrow)],
                        schema=arrow)

    return df.mapInArrow(run, fields)
