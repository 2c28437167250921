"""Reading the domain tables with their declared types, and writing job results.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part files). It is read
with the declared schema from :mod:`waybill.schemas`, never an inferred one: before the scan the
stored Parquet schema (footer metadata only) is compared with the declaration, and a missing or
mistyped column fails the job instead of silently coming back as nulls.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in an unreadable type."""


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        got = {f.name: f.dataType for f in stored.fields}
        return all(f.name in got and _readable(got[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return (isinstance(stored, T.ArrayType)
                and _readable(stored.elementType, declared.elementType))
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.precision - stored.scale <= declared.precision - declared.scale
                and stored.scale <= declared.scale)
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType,
                                                                  T.ByteType)):
        return True
    return type(stored) is type(declared)


def table_scan(spark: SparkSession, tables_dir: str, table: str,
               columns: list[str] | None = None, required: bool = True) -> DataFrame:
    """Read a domain table, or chosen columns of it, in its declared types.

    No row is dropped, merged or altered. When ``required`` is false an absent table reads as an
    empty DataFrame of the declared schema (the reset report counts such a table as empty).
    """
    return scan_path(spark, table_path(tables_dir, table), table, columns, required)


def scan_path(spark: SparkSession, path: str, table: str, columns: list[str] | None = None,
              required: bool = True) -> DataFrame:
    """:func:`table_scan` for rows of a table that are stored at ``path``."""
    declared = schemas.schema(table)
    wanted = columns or [f.name for f in declared.fields]
    by_name = {f.name: f for f in declared.fields}
    unknown = [c for c in wanted if c not in by_name]
    if unknown:
        raise SchemaMismatch(f"{table} declares no column {unknown}")
    try:
        stored = spark.read.parquet(path).schema
    except Exception as exc:  # the path is absent or not Parquet
        if required:
            raise
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], T.StructType([by_name[c] for c in wanted]))
    stored_types = {f.name: f.dataType for f in stored.fields}
    for c in wanted:
        if c not in stored_types:
            raise SchemaMismatch(f"{table}.{c} is missing from {path}")
        if not _readable(stored_types[c], by_name[c].dataType):
            raise SchemaMismatch(
                f"{table}.{c} is stored as {stored_types[c].simpleString()}, "
                f"declared {by_name[c].dataType.simpleString()}")
    read_schema = T.StructType(
        [T.StructField(c, stored_types[c], True) for c in wanted])
    df = spark.read.schema(read_schema).parquet(path)
    casts = []
    for c in wanted:
        if stored_types[c] == by_name[c].dataType:
            casts.append(df[c])
        else:
            casts.append(df[c].cast(by_name[c].dataType).alias(c))
    return df.select(*casts)


def load_tables(spark: SparkSession, tables_dir: str, names: list[str],
                columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Scan several tables; ``columns`` optionally narrows each one to what a job reads."""
    columns = columns or {}
    return {
        n: table_scan(spark, tables_dir, n, columns.get(n),
                      required=n != "system_settings")
        for n in names
    }


def output_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables into.

    ``waybill.output.dir`` wins when set; otherwise results go beside the session's checkpoint
    folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
    """
    root = spark.conf.get("waybill.output.dir", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError(
            "set spark.checkpoint.dir (or waybill.output.dir) to a shared folder for job output")
    return ckpt.rstrip("/") + "/waybill-output"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one write of ``name``; earlier runs are never overwritten."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder and return it read back.

    Reading the written files back cuts the lineage: later steps and the caller scan the stored
    result instead of recomputing the plan.
    """
    path = new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_default_dirs(spark: SparkSession) -> None:
    """Give a local session a checkpoint folder when none is set.

    Only for ``local`` masters (tests, a laptop): a cluster must name shared storage itself, so
    there the missing setting is an error raised by :func:`output_root`.
    """
    if spark.sparkContext.getCheckpointDir():
        return
    if spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return
    if not spark.sparkContext.master.startswith("local"):
        return
    folder = tempfile.mkdtemp(prefix="waybill-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              properties: dict[str, str] | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a domain table from a database over JDBC, in its declared types.

    The read is split into ``partitions`` ranges of ``id`` (bounds from one MIN/MAX query), so
    every executor reads its own slice in parallel. Column selection is pushed into the query by
    Spark; JSON columns (coordinates, dimensions, countries) arrive as text and are parsed into
    their declared nested types, other columns are cast to their declared types.
    """
    declared = schemas.schema(table)
    wanted = columns or [f.name for f in declared.fields]
    props = dict(properties or {})
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lo, hi = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds",
        properties=props).first()
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column="id", lowerBound=int(lo),
                             upperBound=int(hi) + 1, numPartitions=partitions,
                             properties=props)
    got = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in wanted if c not in got]
    if missing:
        raise SchemaMismatch(f"{table} over JDBC lacks {missing}")
    out = []
    for c in wanted:
        target = declared[c].dataType
        if isinstance(target, (T.StructType, T.ArrayType)) and isinstance(got[c], T.StringType):
            out.append(F.from_json(F.col(c), target).alias(c))
        else:
            out.append(df[c].cast(target).alias(c))
    return df.select(*out)
