"""Encoding whole texts into token ids, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices
from waybill.llm.encoding import forced_cut_encoder


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, as little-endian 32-bit integers.

    ``vocabulary`` is the path of a byte-level tokenizer's JSON file, readable on every machine.
    Ids are those of the tokenizers library without added special tokens; special tokens that a
    text spells out are recognised as the library does. A null text counts as empty and has no
    ids; an empty table gives no rows.
    """
    def start():
        encode = forced_cut_encoder(vocabulary).encode
        return lambda part: (part.column("doc_id"),
                             [encode(t or "") for t in part.column("text").to_pylist()])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {kind}, ids binary", start)


def decode_ids(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id",
               ids_column: str = "ids") -> DataFrame:
    """``doc_id, ids, text``: the text that each sequence of ids stands for.

    Special tokens are written out; ids that end inside a character give replacement characters.
    Null ids give an empty text.
    """
    def start():
        decode = forced_cut_encoder(vocabulary).decode
        return lambda part: (part.column("doc_id"), part.column("ids"),
                             [decode(i or b"") for i in part.column("ids").to_pylist()])

    rows = encoded.select(F.col(id_column).alias("doc_id"), F.col(ids_column).alias("ids"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {kind}, ids binary, text string", start)
