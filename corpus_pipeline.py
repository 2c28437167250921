"""Turning raw documents into packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, tables_dir)``: it takes the documents that the stage
before kept and returns those it keeps, with the same columns; the last returns where each piece
of each document lies in the training sequences. The first stage also gives each row a key, by
which later ones tell rows apart, so ids may be null or repeated; the last returns it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import queries
from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.near_duplicates import drop_near_duplicates
from waybill.llm.packing import pack_documents
from waybill.llm.personal_data import mask_personal_data
from waybill.llm.quality import drop_poor
from waybill.llm.row_keys import ROW_KEY, with_row_key
from waybill.sources.tables import table_path, write_table


def _key_of(docs: DataFrame) -> str | None:
    return ROW_KEY if ROW_KEY in docs.columns else None


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that resemble those labelled as poor."""
    voters = queries.quality_voters(spark, tables_dir)
    return with_row_key(drop_poor(docs, voters, queries.LEAST_QUALITY))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of each group of equal texts."""
    return drop_exact_duplicates(docs, keep="largest", key_column=_key_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the oldest of each group of near duplicates."""
    return drop_near_duplicates(docs, key_column=_key_of(docs))


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask identifiers in the texts and bring their lengths up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs, queries.vocabulary("word_bpe_49k.json"), key_column=_key_of(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("personal data", mask_people),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table of documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
