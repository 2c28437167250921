"""Counting the tokens of whole texts without moving their words between machines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices
from waybill.llm.encoding import FRAGMENT, ForcedCutEncoder, forced_cut_encoder


def frequent_lengths(encoder: ForcedCutEncoder) -> dict[str, int]:
    """Token counts of the words that a vocabulary holds whole, which are the frequent ones of
    ordinary text, alone and before a full stop or comma. Bounded by the vocabulary, not the
    corpus."""
    words = [data.decode("utf-8", "ignore") for data in encoder.token_bytes]
    words = [w for w in words if w.strip().isalpha() and FRAGMENT.fullmatch(w)]
    return {w + stop: len(encoder.encode_fragment(w + stop)) // 4
            for w in words for stop in ("", ".", ",")}


class Lengths(dict):
    """The token counts of fragments outside the shared table, found once per worker."""

    LIMIT = 600_000

    def __init__(self, frequent: dict[str, int], encoder: ForcedCutEncoder) -> None:
        super().__init__(frequent)
        self.frequent, self.encoder = frequent, encoder

    def __missing__(self, fragment: str) -> int:
        self[fragment] = n = len(self.encoder.encode_fragment(fragment)) // 4
        return n

    def count(self, text: str) -> int:
        if self.encoder.whole(text):
            return len(self.encoder.encode(text)) // 4
        if len(self) > self.LIMIT:
            self.clear()
            self.update(self.frequent)
        return sum(map(self.__getitem__, FRAGMENT.findall(text)))


@dataclass(frozen=True)
class LengthTable:
    """Frequent fragments and their token counts in the compact form in which they travel."""

    vocabulary: str
    words: str
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: str) -> LengthTable:
        frequent = frequent_lengths(forced_cut_encoder(vocabulary))
        return cls(vocabulary, "\0".join(frequent), np.array(list(frequent.values()), np.uint8))

    def lengths(self) -> Lengths:
        """This worker's counter, which keeps what it has learned from earlier tasks."""
        if self.vocabulary not in _counters:
            _counters.clear()
            _counters[self.vocabulary] = Lengths(
                dict(zip(self.words.split("\0"), self.counts.tolist())),
                forced_cut_encoder(self.vocabulary))
        return _counters[self.vocabulary]


_counters: dict[str, Lengths] = {}


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every document, over its whole text.

    ``vocabulary`` is the path of a byte-level tokenizer's JSON file, readable on every machine;
    counts are those of the tokenizers library without added special tokens. A table of frequent
    words is broadcast; each worker encodes any other fragment once and remembers its length, so
    nothing is shuffled. A null text counts as empty; an empty table gives no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(LengthTable.of(vocabulary))

    def start():
        lengths = table.value.lengths()

        def work(part):
            texts = [t or "" for t in part.column("text").to_pylist()]
            return (part.column("doc_id"), [len(t.encode()) for t in texts],
                    [lengths.count(t) for t in texts])
        return work

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {kind}, n_bytes long, n_tokens long", start)
