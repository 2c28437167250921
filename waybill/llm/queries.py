"""The operators of this package applied to whole tables.

Each function takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (byte_pairs, exact_dedup, language, near_duplicates, packing,
                         personal_data, quality, text_rules, token_counts, vector_duplicates, warc)
from waybill.sources.tables import new_output_path, table_path

#: Texts longer than this many tokens need cutting before training.
TOKEN_LIMIT = 1024
#: Documents that score lower are rejected.
LEAST_QUALITY = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training, so that models can be judged on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many identifiers of each kind it holds, where, and a digest of those
    written without disguise."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list("plain"), 256).alias("base_sha256"),
                        _span_list("found").alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  vocabulary("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of equal texts and whether it is the one that stays, the newest."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the language of its text, learned from documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size in bytes and tokens, and whether it is over the token limit."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                       vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_voters(spark: SparkSession, tables_dir: str) -> quality.Voters:
    """The quality model, learned from labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    docs = _table(spark, tables_dir, "documents").where(~held_out())
    return quality.fit_voters(docs, labels, label_column="quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score and whether it passes."""
    scores = quality.score_quality(_table(spark, tables_dir, "documents"),
                                   quality_voters(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of token ids, and digests of the ids and of their decoded text."""
    path = vocabulary("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), path)
    return byte_pairs.decode_ids(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into archives, then report each record as it is read back."""
    folder = new_output_path(spark, "page-archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).where("kind <> 'quarantined'").select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        "refers_to")


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: how many others have almost its direction, and which one of them stays."""
    return vector_duplicates.vector_duplicates(_table(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def judged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: statistics of its words and lines, and whether they are usual ones."""
    return text_rules.judge_texts(_table(spark, tables_dir, "documents")).select(
        "doc_id", *text_rules.COUNTS, "base_failed", "kept", "distance")
