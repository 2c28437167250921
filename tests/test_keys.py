"""Row numbering, dense ids and tracking numbers: laws that must hold whatever the split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from waybill.operators import keys
from waybill.plans.numbering import number_rows, number_rows_within


def test_number_rows_is_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                     (F.col("id") % 13).alias("g"))
    a = number_rows(df.repartition(3), [F.col("k").asc()], "n", 5)
    b = number_rows(df.repartition(11), [F.col("k").asc()], "n", 4)
    ra = {r["k"]: r["n"] for r in a.collect()}
    rb = {r["k"]: r["n"] for r in b.collect()}
    assert ra == rb == {k: k + 1 for k in range(5000)}


def test_number_rows_within_groups_splits_a_hot_group(spark):
    # one group holds most rows, as a hot key would
    df = spark.range(0, 4000).select(
        F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.col("id") % 5).alias("g"),
        F.col("id").alias("k"))
    out = number_rows_within(df, ["g"], [F.col("k").desc()], "n", 6).collect()
    by_group: dict[int, list[tuple[int, int]]] = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for g, items in by_group.items():
        items.sort(key=lambda x: -x[0])
        assert [n for _, n in items] == list(range(1, len(items) + 1)), g


def test_append_with_ids_dense_above_high_water(spark):
    rows = spark.createDataFrame([(s,) for s in [5, 3, 3, 9, 7]], "seq bigint")
    out = {r["seq"]: r["id"] for r in keys.append_with_ids(rows, 100).collect()}
    assert out == {3: 101, 5: 102, 7: 103, 9: 104}


def test_tracking_numbers_assign_laws(spark):
    ids = spark.range(1, 3001).select(F.col("id"))
    first = keys.tracking_numbers_assign(ids, spark.createDataFrame([], "tracking_number string"))
    drawn = {r["id"]: r["tracking_number"] for r in first.collect()}
    # the first draws become the stored numbers: every row must now get a different one
    existing = spark.createDataFrame([(v,) for v in drawn.values()], "tracking_number string")
    second = keys.tracking_numbers_assign(ids.repartition(7), existing)
    got = {r["id"]: r["tracking_number"] for r in second.collect()}
    assert len(got) == 3000 and len(set(got.values())) == 3000
    assert not set(got.values()) & set(drawn.values())
    assert all(v.startswith("GEX") and len(v) == 11 and all(c in "0123456789ABCDEF" for c in v[3:])
               for v in got.values())
    again = keys.tracking_numbers_assign(ids.repartition(2), existing)
    assert {r["id"]: r["tracking_number"] for r in again.collect()} == got


def test_tracking_numbers_sequential(spark, sf0001):
    from waybill import jobs

    out = jobs.tracking_numbers_sequential(spark, sf0001).collect()
    ns = sorted(r["n"] for r in out)
    assert ns == list(range(1, len(out) + 1))
    assert all(r["tracking_number"] == f"GEX{r['n']:08d}" for r in out)


def test_sequential_numbers_fail_past_eight_digits(spark):
    from waybill.functions.tracking import sequential_number_or_fail

    ok = spark.createDataFrame([(99_999_999,), (7,)], "n bigint")
    assert [r[0] for r in ok.select(sequential_number_or_fail(ok["n"])).collect()] == [
        "GEX99999999", "GEX00000007"]
    over = spark.createDataFrame([(100_000_000,)], "n bigint")
    with pytest.raises(Exception, match="8-digit"):
        over.select(sequential_number_or_fail(over["n"])).collect()
