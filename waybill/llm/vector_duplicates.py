"""Near duplicates among embeddings: vectors of almost the same direction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.components import connected_components
from waybill.llm.vector_graph import VectorGraph
from waybill.sources.tables import write_table

_AUDITED = 1024
_WIDEST = 512


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def close_rows(graph: VectorGraph, queries: np.ndarray, least: float, recall: float,
               itself: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, row of the graph) of a cosine of about ``least`` or more, some queries at a
    time, so that the pairs of a large group never lie in memory together.

    The beam is doubled until, in a check of evenly spaced queries against all rows, queries find
    on average at least ``recall`` of their pairs: both those with few pairs and those with many,
    each query counting the same. ``itself`` names the row that each query is, or -1; such pairs
    don't count in the check. A query whose whole beam is close enough is searched again with a wider
    one, and beyond the widest is compared with every row."""
    size, beam = len(graph.vectors), graph.BEAM
    if itself is None:
        itself = np.full(len(queries), -1)
    audited = np.arange(0, len(queries), max(1, len(queries) // _AUDITED))
    pairs_of = np.zeros(len(audited), np.int64)
    for at in range(0, len(audited), 128):
        part = audited[at:at + 128]
        pairs_of[at:at + 128] = (queries[part] @ graph.vectors.T >= least).sum(1) - (
            itself[part] >= 0)
    audited, pairs_of = audited[pairs_of > 0], pairs_of[pairs_of > 0]
    few = pairs_of < beam

    def found(wanted: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = np.arange(len(wanted))
        while len(left) and beam < min(_WIDEST, size):
            wider = []
            for at in range(0, len(left), 4096):
                some = left[at:at + 4096]
                ids, near = graph.search(wanted[some], beam)
                full = (near >= least).all(1)
                who, which = np.nonzero((near >= least) & ~full[:, None])
                yield some[who], ids[who, which]
                wider.append(some[full])
            left, beam = np.concatenate(wider), beam * 2
        for at in range(0, len(left), 64):
            who, row = np.nonzero(wanted[left[at:at + 64]] @ graph.vectors.T >= least)
            yield left[at + who], row

    def enough(beam: int) -> bool:
        others = np.zeros(len(audited), np.int64)
        for who, row in found(queries[audited], beam):
            others += np.bincount(who[row != itself[audited[who]]], minlength=len(audited))
        share = others / pairs_of
        return all(share[x].mean() >= recall for x in (few, ~few) if x.any())

    while len(audited) and beam < size and not enough(beam):
        beam *= 2
    yield from found(queries, beam)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the rows that the links ``a, b`` connect the smallest of their labels. A label is the
    number of a row that has itself as label."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def vector_duplicates(vectors: DataFrame, id_column: str = "vec_id",
                      vector_column: str = "embedding", least: float = 0.95, shards: int = 6,
                      shard_rows: int = 250_000, recall: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors link when their cosine in double precision is at least ``least``. ``n_links``
    counts the other vectors a vector links with, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks that one. Vectors that are null, empty, zero or hold a null or
    a non-finite number link with nothing, nor do vectors of different lengths with each other or
    rows with a null id; an empty table gives no rows. Ids are whole numbers; different vectors with
    the same id share their links and their component.

    Equal vectors are taken as one first. The others are dealt over ``shards`` indexes, more where
    one would get over ``shard_rows`` vectors, and every vector is looked up in every index.
    Nothing is linked falsely: each pair found is checked. Pairs can be missed; the search widens
    until audits find ``recall`` of them. A lookup gives a number of links per vector, and each
    vector's smallest partner by links within the lookup, so what is stored and shuffled grows with
    the number of vectors and not with that of links.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("v"))
    sound = (F.col("vec_id").isNotNull() & F.col("v").isNotNull()
             & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    distinct = write_table(
        rows.where("sound").groupBy("v").agg(F.min("vec_id").alias("id"),
                                             F.count(F.lit(1)).alias("copies"))
        .withColumn("width", F.size("v")), spark, "vector-groups")
    counted = distinct.count()
    parts = max(shards, -(-counted // shard_rows))
    chunks = -(-counted // shard_rows) or 1

    own = distinct.select("id", "v", "width", "copies", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("shard"))

    def build(shard: pa.Table) -> pa.Table:
        order = np.argsort(shard.column("mixed").to_numpy())
        shard = shard.take(pa.array(order))
        graph = VectorGraph.build(_unit(_matrix(shard.column("v"))))
        return pa.table({
            "shard": shard.column("shard").slice(0, 1), "width": shard.column("width").slice(0, 1),
            "ids": [shard.column("id").to_numpy().tobytes()],
            "copies": [shard.column("copies").to_numpy().tobytes()],
            "vectors": [_matrix(shard.column("v")).tobytes()],
            "layers": pa.array([[layer.tobytes() for layer in graph.layers]],
                               pa.list_(pa.binary()))})

    indexes = write_table(
        own.withColumn("mixed", F.xxhash64("id", F.lit(1))).groupBy("shard", "width").applyInArrow(
            build, "shard long, width int, ids binary, copies binary, vectors binary, "
            "layers array<binary>"),
        spark, "vector-indexes")

    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        if not wanted.num_rows or not index.num_rows:
            return pa.table({"id": np.zeros(0, np.int64), "others": np.zeros(0, np.int64),
                             "partner": np.zeros(0, np.int64)})
        index = index.to_pylist()[0]
        there = np.frombuffer(index["vectors"], np.float64).reshape(-1, index["width"])
        here = _matrix(wanted.column("v"))
        graph = VectorGraph(_unit(there), [
            np.frombuffer(x, np.int32).reshape(-1, 2 * VectorGraph.WIDTH)
            for x in index["layers"]])
        ids, own_ids = np.frombuffer(index["ids"], np.int64), wanted.column("id").to_numpy()
        copies = np.frombuffer(index["copies"], np.int64)
        nodes, node = np.unique(np.concatenate([own_ids, ids]), return_inverse=True)
        own_node, node = node[:len(own_ids)], node[len(own_ids):]
        row_of = np.full(len(nodes), -1)
        row_of[node] = np.arange(len(ids))
        others, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for who, row in close_rows(graph, _unit(here), least - 1e-5, recall, row_of[own_node]):
            for at in range(0, len(who), 100_000):
                a, b = who[at:at + 100_000], row[at:at + 100_000]
                x, y = (z / np.abs(z).max(1, keepdims=True) for z in (here[a], there[b]))
                sure = np.einsum("id,id->i", x, y) >= least * (
                    np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
                sure &= own_node[a] != node[b]
                a, b = a[sure], b[sure]
                np.add.at(others, own_node[a], copies[b])
                labels = join_labels(labels, own_node[a], node[b])
        linked = (others > 0) | (labels != np.arange(len(nodes)))
        return pa.table({"id": nodes[linked], "others": others[linked],
                         "partner": nodes[labels[linked]]})

    chunk = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(chunks))
    everywhere = F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))
    wanted = own.select("id", "v", "width", chunk.alias("chunk"), everywhere.alias("shard"))
    copies = indexes.withColumn("chunk", F.explode(F.expr(f"sequence(0L, {chunks - 1}L)")))
    keys = ("shard", "width", "chunk")
    found = write_table(
        wanted.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(
            look_up, "id long, others long, partner long"), spark, "vector-links")
    # A link that only its other end found still counts as one.
    linked = found.groupBy(F.col("id").alias("a")).agg(
        F.greatest(F.sum("others"), F.lit(1)).alias("others"))
    links = found.select(F.col("id").alias("a"), F.col("partner").alias("b"))

    groups = write_table(
        distinct.join(linked, F.col("id") == F.col("a"), "left")
        .join(connected_components(links), F.col("id") == F.col("node"), "left")
        .select("v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), spark, "vector-results")
    alone = rows.where(~F.col("sound")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where("sound").join(groups, "v").select(
        "vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
