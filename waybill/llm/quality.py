"""Scoring text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices
from waybill.llm.words import text_bytes, word_hashes

#: Characters by what they say about a text's make-up; all others share one class.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
         b"\n\r", b".,;:", b"!?", b"'\"()-", b"|\t", b"<>{}[]=/\\", b"#$%&*+@^_~`")
_KIND_OF = np.full(256, len(KINDS), np.int64)
for _kind, _members in enumerate(KINDS):
    _KIND_OF[list(_members)] = _kind
_SIDE = len(KINDS) + 1
TERMS = _SIDE ** 3
#: Words are counted in this many classes, by their hash.
WORDS = 1024
FEATURES = TERMS + 2 + WORDS


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each run of three character kinds occurs, how many words repeat
    the word before them, and how often each class of words occurs. Each of the three parts has
    length one (square roots of shares), so similar make-up gives a large product whatever the
    lengths of the texts."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    out = np.zeros((n, FEATURES), np.float32)
    kind = _KIND_OF[data]
    if len(kind) > 2:
        term = (kind[:-2] * _SIDE + kind[1:-1]) * _SIDE + kind[2:]
        owner = np.repeat(np.arange(n), np.diff(offsets))
        within = owner[:-2] == owner[2:]
        out[:, :TERMS] = np.bincount(owner[:-2][within] * TERMS + term[within],
                                     minlength=n * TERMS).reshape(n, TERMS)
        out[:, :TERMS] /= np.maximum(out[:, :TERMS].sum(1, keepdims=True), 1)
    words, owner = word_hashes(data, offsets)
    if len(words):
        again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])],
                            minlength=n)
        total = np.maximum(np.bincount(owner, minlength=n), 1)
        out[:, TERMS] = again / total
        classes = owner * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
        out[:, TERMS + 2:] = np.bincount(classes, minlength=n * WORDS).reshape(n, WORDS) / total[:, None]
    out[:, TERMS + 1] = 1 - out[:, TERMS]
    return np.sqrt(out)


@dataclass(frozen=True)
class Voters:
    """Labelled documents as unit vectors in a latent space; bounded by the fitting sample."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, rows: np.ndarray) -> np.ndarray:
        spots = rows @ self.axes - self.mean @ self.axes
        return spots / np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest voters."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.place(rows) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0.0, 1.0)


def _main_axes(matrix: np.ndarray, mean: np.ndarray, dimensions: int,
               rounds: int = 12) -> np.ndarray:
    """The directions in which the rows differ most, found by turning a few directions towards them
    round by round; this takes little memory beside the matrix itself."""
    start = np.random.default_rng(0).normal(size=(matrix.shape[1], dimensions + 8))
    axes = np.linalg.qr(start.astype(np.float32))[0]
    for _ in range(rounds):
        spots = matrix @ axes - mean @ axes
        turned = matrix.T @ spots - np.outer(mean, spots.sum(0))
        axes, sizes, _ = np.linalg.svd(turned, full_matrices=False)
    return np.ascontiguousarray(axes[:, :dimensions])


def fit_voters(docs: DataFrame, labels: DataFrame, text_column: str = "text",
               label_column: str = "label", id_column: str = "doc_id", sample: int = 4000,
               dimensions: int = 32, neighbours: int = 15) -> Voters:
    """Learn the latent space and place the voters in it.

    At most ``sample`` rows of ``labels`` whose id is one of ``docs`` vote, chosen by a hash of
    their id, so the model has the same size for any corpus. Rows with a null label are left out.
    The choice is made from ids alone, before any text is read. Features are computed on the
    executors; the driver decomposes a matrix of ``sample`` rows.
    """
    ids = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).join(
        docs.select(F.col(id_column).alias("id")), "id", "left_semi").orderBy(
        F.xxhash64("id"), "id", "label").limit(sample)
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(ids), "id")

    def start():
        return lambda part: ([row.tobytes() for row in features(part.column("text"))],
                             part.column("label"))

    rows = map_slices(chosen, "features binary, label double", start).toArrow()
    if not rows.num_rows:
        empty = np.zeros((0, 1), np.float32)
        return Voters(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), empty,
                      np.zeros(0), neighbours)
    # read where it lies, without a copy
    stored = rows.column("features").combine_chunks()
    matrix = np.frombuffer(stored.buffers()[2], np.float32, rows.num_rows * FEATURES).reshape(
        -1, FEATURES)
    mean = matrix.mean(0)
    axes = _main_axes(matrix, mean, dimensions)
    voters = Voters(mean, axes, np.zeros((0, 1)), np.zeros(0), neighbours)
    return Voters(mean, axes, voters.place(matrix),
                  rows.column("label").to_numpy(zero_copy_only=False), neighbours)


def score_quality(docs: DataFrame, voters: Voters, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher when label 1 is likelier.

    Every whole text is compared with every voter. A null text counts as empty, and empty texts
    are scored like any other; without voters every score is 0.5. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def start():
        model = shared.value
        return lambda part: (part.column("doc_id"),
                             model.score(features(part.column("text"))))

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {kind}, score double", start)


def drop_poor(docs: DataFrame, voters: Voters, least: float,
              text_column: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, as :func:`score_quality` scores them, with all
    their columns. Each row is judged by its own text, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    at = docs.columns.index(text_column)

    def start():
        model = shared.value
        return lambda part: part.filter(
            pa.array(model.score(features(part.column(at))) >= least)).columns

    return map_slices(docs, docs.schema, start)
