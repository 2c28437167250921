"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from waybill.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int"


def search_all(rows: list[tuple], every: int) -> set[tuple]:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    codes = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = codes @ codes[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(ids[a], ids[p], k, ids[n], scores[p], scores[n])
                    for k, n in enumerate(near, start=1)}
    return out


@pytest.mark.parametrize("rows_a_block, large", [(65_536, 1), (40, 1), (40, 1 << 16)])
def test_matches_a_search_over_all_pairs(spark, monkeypatch, rows_a_block, large):
    monkeypatch.setattr(mining, "BLOCK_ROWS", rows_a_block)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 20)) * 0.4) * large
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0] * 20, None), (1020, [float("nan")] * 20, 1),
           (1030, [None] * 20, 1), (1040, [float("inf")] * 20, 1), (1050, [], 1),
           (1060, [1.0] * 3, 1), (None, [1.0] * 20, 1)]
    got = mining.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == search_all(rows, 10)


def test_an_empty_table_gives_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
