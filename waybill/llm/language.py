"""Telling a text's language by how few phrases of labelled text it can be pieced from."""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices

UNKNOWN = "und"
SYMBOLS = 64
SEGMENT = 256


class SuffixAutomaton:
    """Every substring of one text as a path from the root; ``steps[state]`` maps symbols on."""

    def __init__(self, symbols: np.ndarray) -> None:
        steps: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for s in symbols.tolist():
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and s not in steps[at]:
                steps[at][s] = new
                at = link[at]
            if at >= 0:
                to = steps[at][s]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and steps[at].get(s) == to:
                        steps[at][s] = copy
                        at = link[at]
            last = new
        self.steps = steps

    def transitions(self) -> np.ndarray:
        """``state * SYMBOLS + symbol`` and the state it leads to, for every step, by state."""
        return np.array([(state * SYMBOLS + s, to) for state, on in enumerate(self.steps)
                         for s, to in on.items()], np.int32).reshape(-1, 2)


def parsing_table(transitions: np.ndarray) -> np.ndarray:
    """``table[state * SYMBOLS + symbol]``: the next state while the match goes on; where it
    ends, the state after ``symbol`` as the start of a new phrase, as ``-1 - state``."""
    at, to = transitions.T
    root = np.zeros(SYMBOLS, np.int32)
    first = at < SYMBOLS
    root[at[first]] = to[first]
    table = np.tile(-1 - root, int(to.max(initial=0)) + 1)
    table[at] = to
    return table


@dataclass(frozen=True)
class LanguageModel:
    """The steps of one automaton per language over a shared set of symbols; bounded by the fitting
    text. Tasks make the much larger parsing tables from them."""

    languages: list[str]
    alphabet: dict[int, int]
    transitions: list[np.ndarray]

    def symbols(self, text: str) -> np.ndarray:
        """The letters of a text as symbols, with 0 for each stretch of anything else. A letter
        that no training text has gets the last symbol."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _lookup(self.alphabet)[np.minimum(points, _TOP)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep]

    @staticmethod
    def phrases(texts: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
        """Phrases per symbol needed for each text (rows) from each language's table (columns).

        All texts are parsed side by side in segments, so a step of the loop advances every
        segment by one symbol; a segment's end also ends a phrase."""
        pieces = [-(-len(t) // SEGMENT) for t in texts]
        owner = np.repeat(np.arange(len(texts)), pieces)
        grid = np.full((len(owner), SEGMENT), -1, np.int16)
        row = 0
        for text, n in zip(texts, pieces):
            grid[row:row + n].reshape(-1)[:len(text)] = text
            row += n
        order = np.argsort(-(grid >= 0).sum(1), kind="stable")
        steps = np.ascontiguousarray(grid[order].T)
        active = (steps >= 0).sum(1)
        out = np.zeros((len(texts), len(tables)))
        for column, table in enumerate(tables):
            state = np.zeros(len(owner), np.int64)
            count = np.ones(len(owner), np.int64)
            for n, symbols in zip(active, steps):
                if not n:
                    break
                to = table[state[:n] * SYMBOLS + symbols[:n]]
                ended = to < 0
                count[:n] += ended
                state[:n] = np.where(ended, -1 - to, to)
            out[:, column] = np.bincount(owner[order], count, minlength=len(texts))
        return out / np.maximum([len(t) for t in texts], 1)[:, None]


_TOP = 0x2FFFF
_tables: dict[int, np.ndarray] = {}


def _lookup(alphabet: dict[int, int]) -> np.ndarray:
    """Symbols by code point: known letters, other letters (the last symbol) and the rest (0)."""
    if id(alphabet) not in _tables:
        table = np.zeros(_TOP + 1, np.int16)
        table[[c for c in range(_TOP) if unicodedata.category(chr(c))[0] in "LM"]] = SYMBOLS - 1
        for point, symbol in alphabet.items():
            table[point] = symbol
        _tables.clear()
        _tables[id(alphabet)] = table
    return _tables[id(alphabet)]


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  id_column: str = "doc_id", documents: int = 60,
                  characters: int = 60_000) -> LanguageModel:
    """Build an automaton per language of ``labelled``.

    Each language is learned from at most ``documents`` rows, chosen by a hash of their id. Whole
    texts teach until ``characters`` are reached, shorter than that before longer ones, so the
    model has about the same size for any corpus. Rows without a language or a letter teach
    nothing.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    by_hash = Window.partitionBy("lang").orderBy("long", "hash", "id")
    # ids are chosen before texts are read, so that no text is shuffled
    chosen = rows.select(
        F.col(lang_column).alias("lang"), F.col(id_column).alias("id"),
        (F.char_length(text_column) > characters).alias("long"),
        F.xxhash64(id_column).alias("hash")).withColumn(
        "place", F.row_number().over(by_hash)).where(F.col("place") <= documents)
    taught = rows.join(F.broadcast(chosen.select("id", "place")),
                       F.col(id_column).eqNullSafe(F.col("id"))).select(
        F.col(lang_column).alias("lang"), "place", F.col(text_column).alias("text")).orderBy(
        "lang", "place", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in taught:
        known = texts.setdefault(row["lang"], [])
        if sum(map(len, known)) < characters:
            known.append(row["text"].lower())
    letters = Counter(c for parts in texts.values() for text in parts for c in text
                      if c.isalpha() and ord(c) < _TOP)
    alphabet = {ord(c): i for i, (c, _) in enumerate(
        sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:SYMBOLS - 2], start=1)}
    model = LanguageModel(list(texts), alphabet, [])
    for parts in texts.values():
        model.transitions.append(SuffixAutomaton(model.symbols("\n".join(parts))).transitions())
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    The language whose labelled text yields the text in the fewest phrases per letter wins; ties
    go to the first in byte order. ``score`` (0 to 1) is its share against the other languages.
    A null text, one without a letter, or a model without languages gives ``und`` and 0. An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        tables = [parsing_table(steps) for steps in known.transitions]

        def work(part: pa.RecordBatch):
            texts = [known.symbols(t or "") for t in part.column("text").to_pylist()]
            lettered = np.array([bool(t.any()) for t in texts]) & bool(known.languages)
            if not known.languages:
                return part.column("doc_id"), [UNKNOWN] * len(texts), np.zeros(len(texts))
            rates = known.phrases(texts, tables)
            best = rates.argmin(1)
            share = np.exp(-40 * (rates - rates.min(1, keepdims=True)))
            return (part.column("doc_id"),
                    [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                    np.where(lettered, 1 / share.sum(1), 0.0))
        return work

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {kind}, lang_pred string, score double", start)
