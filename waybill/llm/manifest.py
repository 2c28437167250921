"""A Merkle tree over a dataset's rows, with a proof for each row that it belongs to the dataset."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.plans.numbering import number_rows, number_rows_within
from waybill.plans.sizing import broadcast_if_small
from waybill.sources.tables import write_table

#: Level by level from the leaf up, the nodes before and after a row's own in its run, end to end.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values, each with its length in bytes before it; null is ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof: another one than the dataset's if the leaf has
    changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def _levels(nodes: list[str], fanout: int) -> list[list[str]]:
    """The nodes of a tree over ``nodes``, from these up to the single one that remains."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[at:at + fanout]).encode()).hexdigest()
                       for at in range(0, len(below), fanout)])
    return levels


def _exchange(parts: DataFrame, fanout: int) -> DataFrame:
    """Lead every part of a tree (``tree, at, size, node``) to the root, gathering its proof.

    In each round, aligned groups of ``fanout`` nodes swap hashes: every part below one node meets
    one part below each of the others, and each of them hashes the parent by itself. So all
    parts hold the root in the end, and nothing is sent back down. Where the last node has fewer
    parts than its siblings, these serve several partners. A tree's single part is its root.
    """
    spark = parts.sparkSession
    parts = parts.withColumn("proof", F.expr(f"cast(array() AS {PROOF})"))
    largest, width = parts.agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        placed = parts.selectExpr("*", f"at div {width} AS nth", f"at % {width} AS seat")
        sent = placed.selectExpr("*", f"""explode(CASE WHEN nth % {fanout} = 0 THEN array(seat)
            ELSE sequence(seat, {width - 1}L, least({width}L, size - nth * {width})) END) AS meets""")
        runs = sent.groupBy("tree", F.expr(f"nth div {fanout} AS run"), "meets").agg(F.expr(
            "sort_array(collect_list(struct(nth, at, size, node, meets = seat AS own,"
            " CASE WHEN meets = seat THEN proof END AS proof))) AS nodes"))
        joined = "array_join(transform({}, n -> n.node), '')"
        before = joined.format("filter(nodes, n -> n.nth < me.nth)")
        after = joined.format("filter(nodes, n -> n.nth > me.nth)")
        parts = write_table(
            runs.selectExpr("tree", "nodes", "explode(filter(nodes, n -> n.own)) AS me").selectExpr(
                "tree", "me.at", "me.size",
                f"if(me.size > {width}, sha2({joined.format('nodes')}, 256), me.node) AS node",
                f"if(me.size > {width}, array_append(me.proof, struct({before} AS before,"
                f" {after} AS after)), me.proof) AS proof"), spark, "manifest-parts")
        width *= fanout
    return parts.withColumnRenamed("node", "root")


def build_manifest(rows: DataFrame, leaf_column: str = "leaf", id_column: str = "doc_id",
                   group_column: str = "lang", fanout: int = 2, height: int = 12) -> DataFrame:
    """Join the digests of all rows in one tree and give each row its proof.

    Rows of a group are leaves in order of their ids. While several nodes remain, every
    ``fanout`` consecutive ones (the last run may have fewer, even one) become the hash of their
    digests end to end. What remains is the group's ``subroot``; subroots in order of their
    groups, null first, are joined likewise into the ``root``. Returns ``row`` (a struct of all
    given columns), ``subroot``, ``root`` and ``proof`` for :func:`fold_proof`.

    Rows with a null id come first; equal ids stand in order of their digests. Repeated rows
    are a leaf each. An empty table gives no rows.

    Each part of a tree, ``height`` levels high, is hashed in one task, so a task never holds more
    than ``fanout ** height`` leaves however large a group is. Parts then exchange their roots.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.struct("*").alias("row"), F.col(group_column).alias("tree"),
                         F.col(id_column).alias("id"), F.col(leaf_column).alias("leaf"))
    numbered = number_rows_within(
        leaves, ["tree"], [F.col("id").asc_nulls_first(), F.col("leaf")]).selectExpr(
        "row", "tree", "leaf", "n", f"(n - 1) div {fanout ** height} AS at")
    tree_type = numbered.schema["tree"].dataType

    roots_schema = T.StructType([T.StructField("tree", tree_type), T.StructField("at", T.LongType()),
                                 T.StructField("node", T.StringType()),
                                 T.StructField("climbed", T.IntegerType())])
    roots_arrow = to_arrow_schema(roots_schema)

    def part_root(part: pa.Table) -> pa.Table:
        levels = _levels(part.sort_by("n").column("leaf").to_pylist(), fanout)
        first = part.slice(0, 1)
        return pa.table([first.column("tree"), first.column("at"), levels[-1],
                         pa.array([len(levels) - 1], pa.int32())], schema=roots_arrow)

    roots = write_table(numbered.select("tree", "at", "leaf", "n").groupBy("tree", "at").applyInArrow(
        part_root, roots_schema), spark, "manifest-parts")
    sizes = roots.groupBy(F.col("tree").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    # the last part of a larger tree may be lower than the others: its root is hashed up to their height
    lower = f"if(size > 1, {height} - climbed, 0)"
    parts = roots.join(broadcast_if_small(sizes), F.expr("tree <=> of")).selectExpr(
        "tree", "at", "size", f"array_repeat(struct('' AS before, '' AS after), {lower}) AS lone",
        "node")
    levelled = parts.withColumn("node", fold_proof(F.col("node"), F.col("lone")))
    within = _exchange(levelled.drop("lone"), fanout)

    subroots = number_rows(within.where("at = 0").select("tree", "root"),
                           [F.col("tree").asc_nulls_first()])
    above = _exchange(subroots.selectExpr(
        "0 AS tree", "n - 1 AS at", f"{subroots.count()}L AS size", "root AS node"), fanout)
    above = subroots.selectExpr("tree AS of", "root AS subroot", "n - 1 AS nth").join(
        above.selectExpr("at AS nth", "root", "proof AS above"), "nth")
    paths = within.selectExpr("tree", "at", "proof AS inside").join(
        parts.selectExpr("tree AS same", "at AS part", "lone"),
        F.expr("tree <=> same AND at = part")).join(
        broadcast_if_small(above), F.expr("tree <=> of")).selectExpr(
        "tree", "at", "subroot", "root", "concat(lone, inside, above) AS path")

    result = T.StructType([numbered.schema["row"], *T._parse_datatype_string(
        f"subroot string, root string, proof {PROOF}").fields])
    result_arrow = to_arrow_schema(result)

    def with_proofs(part: pa.Table, path: pa.Table) -> pa.Table:
        part, upper = part.sort_by("n"), path.to_pylist()[0]
        levels = _levels(part.column("leaf").to_pylist(), fanout)[:-1]
        before, after = [], []
        for leaf in range(part.num_rows):
            at = leaf
            for nodes in levels:
                run = at - at % fanout
                before.append("".join(nodes[run:at]))
                after.append("".join(nodes[at + 1:run + fanout]))
                at //= fanout
            before += [level["before"] for level in upper["path"]]
            after += [level["after"] for level in upper["path"]]
        deep = len(levels) + len(upper["path"])
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()),
                                            pa.array(after, pa.string())], ["before", "after"])
        offsets = pa.array(range(0, deep * part.num_rows + 1, deep) if deep
                           else [0] * (part.num_rows + 1), pa.int32())
        return pa.table([part.column("row"), [upper["subroot"]] * part.num_rows,
                         [upper["root"]] * part.num_rows, pa.ListArray.from_arrays(offsets, steps)],
                        names=result_arrow.names).cast(result_arrow)

    return numbered.groupBy("tree", "at").cogroup(paths.groupBy("tree", "at")).applyInArrow(
        with_proofs, result)
