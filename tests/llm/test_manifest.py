"""The dataset manifest against a tree built plainly, for several shapes and sizes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from waybill.llm.manifest import build_manifest, fold_proof, row_digest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, height", [(2, 12), (2, 1), (3, 1), (4, 2)])
def test_every_row_leads_to_the_root(spark, fanout, height):
    sizes = {None: 1, "a": 2, "b": 37, "é": 11, "Z": 9}
    rows = [(i * 7 % 64, lang, digest(f"{lang}{i}"), "other") for lang, n in sizes.items()
            for i in range(n)]
    rows += [(None, "a", digest("x"), "other"), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string")
    found = build_manifest(table, fanout=fanout, height=height).withColumn(
        "folded", fold_proof(F.col("row.leaf"), F.col("proof"))).withColumn(
        "changed", fold_proof(F.lit(digest("changed")), F.col("proof"))).collect()
    subroots = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted((r for r in rows if r[1] == lang), key=lambda r: (
            r[0] is not None, r[0] or 0, r[2]))
        subroots[lang] = plain_root([r[2] for r in leaves], fanout)
    root = plain_root(list(subroots.values()), fanout)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["folded"]) == (subroots[r["row"]["lang"]], root, root)
        assert r["changed"] != root


def test_small_tables_and_row_digests(spark):
    schema = "doc_id long, lang string, leaf string"
    assert build_manifest(spark.createDataFrame([], schema)).count() == 0
    one = build_manifest(spark.createDataFrame([(1, None, "ab")], schema)).first()
    assert (one["root"], one["subroot"], one["proof"]) == ("ab", "ab", [])
    got = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(
        row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == digest("2:12-2:é")
