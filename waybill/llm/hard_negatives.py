"""For rows with a label, the rows of other labels that are nearly as similar as their own kind."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.row_keys import ROW_KEY, number_rows
from waybill.sources.tables import write_table

#: Rows and anchors that one task compares at a time.
BLOCK_ROWS = 65_536
BLOCK_ANCHORS = 8_192
#: Dimensions read between two looks at the candidates.
STRIDE = 8


class Block:
    """Vectors of one length, stored by dimension, with the range of values of each."""

    def __init__(self, vectors: np.ndarray) -> None:
        peak = float(np.abs(vectors).max(initial=0))
        # whole numbers this small add up exactly as floats, which multiply faster
        exact = vectors.shape[1] * peak * peak < 2 ** 53
        self.columns = np.ascontiguousarray(vectors.T, np.float64 if exact else np.int64)
        self.low = self.columns.min(1, initial=0)
        self.high = self.columns.max(1, initial=0)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray,
             useful: Callable[[np.ndarray, np.ndarray], np.ndarray]
             ) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that stay useful to the end, and their products with the anchor.

        Dimensions are read in descending order of the anchor's values. After each few, the least
        and most that the others can add bound every product, and ``useful`` tells by these
        bounds which candidates to go on with."""
        anchor = anchor.astype(self.columns.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (
            ends.min(0), ends.max(0)))
        score = np.zeros(len(candidates), self.columns.dtype)
        for at in range(0, len(order), STRIDE):
            read = order[at:at + STRIDE]
            score += anchor[read] @ self.columns[np.ix_(read, candidates)]
            after = min(at + STRIDE, len(order))
            stay = useful(score + least[after], score + most[after])
            if not stay.all():
                candidates, score = candidates[stay], score[stay]
            if not len(candidates):
                break
        return candidates, score.astype(np.int64)


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[-k] if len(values) >= k else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by the smaller id."""
    near = np.flatnonzero(scores >= _kth_largest(scores, k))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _vectors(part: pa.Table) -> np.ndarray:
    values = part.column("code").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(part.num_rows, -1)


def _compare(rows: DataFrame, anchors: DataFrame, schema: str,
             find: Callable[[dict, Block, dict[str, np.ndarray]], list[tuple]]) -> DataFrame:
    """Run ``find`` for every anchor on every block of rows, each pair of blocks in one task.

    ``find`` gets the anchor, the block and its rows' keys, ids and labels, and gives the result
    rows."""
    spark = rows.sparkSession
    parts = max(-(-rows.count() // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = max(-(-anchors.count() // BLOCK_ANCHORS), 1)
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and chunk.num_rows:
            vectors = Block(_vectors(block))
            known = {name: block.column(name).to_numpy() for name in (ROW_KEY, "id", "label")}
            codes = _vectors(chunk)
            for anchor, code in zip(chunk.drop_columns(["code"]).to_pylist(), codes):
                found += find(anchor | {"code": code}, vectors, known)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)]
                        or [pa.array([], pa.int64())] * len(names), names=names)

    key = ["dimensions", "part", "chunk"]
    spread = rows.withColumn("part", F.pmod(F.xxhash64(ROW_KEY), F.lit(parts))).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    # named anew, since both sides come from one table
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns]).withColumn("chunk", F.pmod(F.xxhash64(ROW_KEY), F.lit(chunks)).cast("int")
                               ).withColumn("part", F.explode(F.sequence(
                                   F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return spread.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(compare, schema)


def _ranked(found: DataFrame, *of: str, most: int) -> DataFrame:
    """The best ``most`` of what all blocks found; each gave no more than that itself."""
    order = Window.partitionBy(*of).orderBy(F.col("score").desc(), "id", ROW_KEY)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label",
                   positives: int = 5, negatives: int = 5, scale: int = 256,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and
    rounded down. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each, the result lists the first ``negatives`` rows of other labels that
    score from ``least_percent`` percent of the positive's score up to that score itself. Ties
    go to the smaller id. Where there are fewer, all are listed; where none, the pair gives no row.

    Rows with a null id or label, a null vector, or a component that is null or not finite take no
    part. Vectors of different lengths are not compared. Ids and labels are whole numbers; rows
    that repeat an id are rows of their own. An empty table gives no rows.

    All rows are compared with all anchors, block by block. A row's product is not worked out to
    the end once its bounds show that it cannot be among those wanted.
    """
    spark = vectors.sparkSession
    code = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector_column, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = number_rows(vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.when(sound, code).alias("code"), F.size(vector_column).alias("dimensions"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        "id is not null and label is not null and code is not null and dimensions > 0"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def find_positives(anchor: dict, block: Block, known: dict[str, np.ndarray]) -> list[tuple]:
        same = np.flatnonzero((known["label"] == anchor["label"])
                              & (known[ROW_KEY] != anchor[ROW_KEY]))
        near, scores = block.scan(anchor["code"], same, lambda low, high: (
            high >= _kth_largest(low, positives)))
        return [(anchor[ROW_KEY], near_key, near_id, score) for near_key, near_id, score in (
            (known[ROW_KEY][near[i]], known["id"][near[i]], scores[i])
            for i in _first(scores, known["id"][near], positives))]

    found = _compare(rows, anchors, f"anchor long, {ROW_KEY} long, id long, score long",
                     find_positives)
    wanted = write_table(_ranked(found, "anchor", most=positives).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")),
        spark, "hard-negative-positives")

    def find_negatives(anchor: dict, block: Block, known: dict[str, np.ndarray]) -> list[tuple]:
        windows = [(-(-least_percent * p["score"] // 100), p["score"]) for p in anchor["positives"]]

        def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(low), bool)
            for least, most in windows:
                inside = low[(low >= least) & (high <= most)]
                stay |= (low <= most) & (high >= max(least, _kth_largest(inside, negatives)))
            return stay

        near, scores = block.scan(anchor["code"], np.flatnonzero(known["label"] != anchor["label"]),
                                  useful)
        out = []
        for positive, (least, most) in zip(anchor["positives"], windows):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_first(scores[inside], known["id"][near[inside]], negatives)]:
                out.append((anchor[ROW_KEY], positive["rank"], known[ROW_KEY][near[i]],
                            known["id"][near[i]], scores[i]))
        return out

    asking = anchors.join(wanted, F.col(ROW_KEY) == F.col("anchor")).drop("anchor")
    found = _compare(rows, asking, f"anchor long, nth long, {ROW_KEY} long, id long, score long",
                     find_negatives)
    pairs = asking.select(F.col(ROW_KEY).alias("anchor"), F.col("id").alias("anchor_id"),
                          F.explode("positives").alias("p")).select(
        "anchor", "anchor_id", F.col("p.rank").alias("nth"), F.col("p.id").alias("positive_id"),
        F.col("p.score").alias("positive_score"))
    return _ranked(found, "anchor", "nth", most=negatives).join(pairs, ["anchor", "nth"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
