"""The corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_texts import vocabulary
from waybill.llm import exact_dedup, near_duplicates
from waybill.sources.tables import write_table


def test_rows_are_judged_by_themselves_whatever_their_ids(spark, sf0001):
    vocabulary("word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = write_table(stage(spark, docs, sf0001), spark, "case")
    rows = [r.asDict() for r in docs.select(columns).orderBy("doc_id").limit(6).collect()]
    texts = sorted(r["text"] for r in rows)
    ids = [None, None, None, 4, 9, 9]
    repeats = [1, 1, 2, 3, 1, 1]
    odd = [r | {"doc_id": i} for r, i, n in zip(rows, ids, repeats) for _ in range(n)]
    docs = spark.createDataFrame([tuple(r[c] for c in columns) for r in odd],
                                 docs.select(columns).schema)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, sf0001), spark, "case")
        left.append(docs.count() if name != "best-fit packing" else docs.where("start = 0").count())
        if name == "near-duplicate join":
            assert sorted(r["text"] for r in docs.collect()) == texts
            assert sorted(str(r["doc_id"]) for r in docs.collect()) == sorted(map(str, ids))
    assert left == [9, 6, 6, 6, 6]
    pieces = docs.collect()
    assert len({(r["_row_key"], r["piece"]) for r in pieces}) == len(pieces)


def test_of_each_group_one_row_stays_with_the_asked_id(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "A b"), (1, "a b"), (5, "a B"), (5, "a b"), (5, "other"), (7, "other"),
            (2, base), (2, base + " more"), (None, base), (None, "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    newest = exact_dedup.drop_exact_duplicates(docs, keep="largest").collect()
    assert sorted((r["text"].lower(), r["doc_id"] or 0) for r in newest) == sorted(
        [("a b", 5), ("other", 7), (base, 2), (base + " more", 2), ("lone", 0)])
    oldest = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r["text"].lower()[:5], r["doc_id"] or 0) for r in oldest) == sorted(
        [("a b", 1), ("other", 5), (base[:5], 2), ("lone", 0)])
