"""Exact duplicates: groups of documents with the same text, and the one that stays of each."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.row_keys import ROW_KEY, number_rows, one_row


def _folded(text_column: str) -> Column:
    return F.translate(F.coalesce(F.col(text_column), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they have the same bytes after lower-casing A-Z; a null text counts as
    empty. Of each group the row with the ``smallest`` (or ``largest``) id stays. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; an empty table gives no rows, and a row
    whose id is null joins its group but stays only where all ids of the group are null.

    Texts meet under a 128-bit content hash and are then compared byte by byte, so a hash
    collision never merges two texts. Each task first reduces its own copies to one row, so a
    text that a third of all rows share costs one row per task.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    rows = docs.select(F.col(id_column).alias("doc_id"), _folded(text_column).alias("body"))
    hashed = rows.select("doc_id", "body", F.unhex(F.md5("body")).alias("content_hash"))
    winner = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    groups = (
        hashed.groupBy("content_hash", "body")
        .agg(winner.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id",
                "group_size"))
    keys = hashed.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    return keys.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          keep: str = "smallest", key_column: str | None = None) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Texts are equal as in :func:`exact_duplicates`. Of each group one row stays: one with the
    ``smallest`` (or ``largest``) id, or any where all ids are null. Ids may repeat, within a
    group or across groups. ``key_column`` names a column of a stored table that differs in
    every row; without one, rows are numbered in a written copy.
    """
    if key_column is None:
        return drop_exact_duplicates(number_rows(docs), id_column, text_column, keep,
                                     ROW_KEY).select(docs.columns)
    body = _folded(text_column)
    kept = docs.select(F.col(key_column).alias("key"), F.col(id_column).alias("id"),
                       body.alias("body")).groupBy(F.unhex(F.md5("body")), "body").agg(
        one_row("key", "id", keep).alias(key_column)).select(key_column)
    return docs.join(kept, key_column, "left_semi").select(docs.columns)
