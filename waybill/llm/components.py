"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.tables import write_table


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node that
    can be reached from it.

    Each round hangs every node's neighbours onto the smallest of them, first the larger ones and
    then the rest, which at least halves long chains. A node with very many links is reduced by
    partial aggregation and its links are joined in a shuffle that splits large partitions. Links
    with a null end and links of a node to itself join nothing; an empty table gives no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b and a is not null and b is not null").distinct()
    edges = write_table(edges, edges.sparkSession, "component-links")
    before = None
    for _ in range(rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _hang(both, both.where("b > a"))
        edges = write_table(_hang(hung, hung, keep_own=True), edges.sparkSession,
                            "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40)),
                        F.sum(F.hash("b").cast("long"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hang(neighbours: DataFrame, moved: DataFrame, keep_own: bool = False) -> DataFrame:
    """Link the far ends in ``moved`` to the smallest node beside each node, itself included."""
    least = neighbours.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    ends = moved.join(least, moved["a"] == least["node"]).select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_own:
        ends = ends.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return ends.where("a > b").distinct()
