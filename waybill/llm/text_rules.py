"""Rejecting texts by fixed limits and as outliers among texts of their language and source."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.plans.sizing import broadcast_if_small
from waybill.sources.tables import write_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What a text is judged by, and the least standard deviation that counts for it: where all texts
#: of a group are alike, one that differs by little is still usual. The first only explains the
#: others: no text is rejected for its length.
FEATURES = {
    "ln(n_words)": 0.05,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.1,
    "n_repeat_words / n_words": 0.1,
}
_P = len(FEATURES)
_PAIRS = list(combinations_with_replacement(range(_P), 2))
_MEANS = [f"m{i}" for i in range(_P)]
#: Added to each covariance: the least variance of a feature.
_LEAST = {(i, j): spread ** 2 if i == j else 0.0
          for i, spread in enumerate(FEATURES.values()) for j in range(_P)}
#: Distances are sorted into bins this much of their logarithm wide.
_BIN = 1 / 32


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with counts of its words and lines.

    Words are runs of characters other than ASCII white space, ``word_chars`` the characters in
    them. ``n_dup_lines`` are lines with a word that equal an earlier line, ``n_repeat_words``
    words in a run of three words that the text holds more than once. A null text has no words.

    Runs are compared by 64-bit hashes. Only where some are equal are they sorted within their
    text, so that equal ones stand side by side; no word is shuffled.
    """
    kept = [f"`{c}`" for c in docs.columns if c != text_column]
    split = docs.withColumnRenamed(text_column, "_text").selectExpr(
        *kept,
        r"array_remove(split(ifnull(_text, ''), r'[\x20\x09-\x0D]+'), '') AS _words",
        r"filter(split(ifnull(_text, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS _lines",
        r"regexp_replace(ifnull(_text, ''), r'[^#*$%&|<>\p{Lu}]+', '') AS _marks")
    hashed = split.selectExpr(
        *kept, "size(_words) AS n_words", "char_length(array_join(_words, '')) AS word_chars",
        r"char_length(regexp_replace(_marks, r'\p{Lu}+', '')) AS n_symbols",
        "char_length(_marks) AS n_marks", "size(_lines) AS n_lines",
        "size(_lines) - size(array_distinct(_lines)) AS n_dup_lines",
        "transform(_words, (word, at) -> xxhash64(word, get(_words, at + 1), get(_words, at + 2)))"
        " AS _runs")
    counts = ["n_words", "word_chars", "n_symbols", "n_marks - n_symbols AS n_capitals", "n_lines",
              "n_dup_lines"]
    repeated = hashed.selectExpr(
        *kept, *counts,
        "CASE WHEN size(array_distinct(_runs)) < size(_runs)"
        " THEN sort_array(transform(_runs, (run, at) -> struct(run, at))) END AS _runs").selectExpr(
        "* EXCEPT (_runs)", "filter(_runs, (r, i) -> r.run = get(_runs, i - 1).run"
        " OR r.run = get(_runs, i + 1).run) AS _again")
    covered = "flatten(transform(_again, r -> array(r.at, r.at + 1, r.at + 2)))"
    return repeated.selectExpr(
        *kept, *[f"bigint({c.split()[-1]}) AS {c.split()[-1]}" for c in counts],
        f"ifnull(bigint(size(array_distinct({covered}))), 0) AS n_repeat_words")


def _chi_square_share(x: float, degrees: int) -> float:
    """The share of a chi-square distribution below ``x``, for an even number of degrees."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k)
                                      for k in range(degrees // 2))


def _consistency(share: float) -> float:
    """How much wider normal data are than the ``share`` of them nearest to their centre."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = ((middle, high) if _chi_square_share(middle, _P) < share else (low, middle))
    return share / _chi_square_share(low, _P + 2)


def _squared_distance(first: int) -> str:
    """The squared distance of a point ``x0, x1, ...`` from its group's centre in units of its
    spread. Features before ``first`` add nothing of their own, but explain the others."""
    return " + ".join("pow(" + " + ".join(
        f"w{i}_{j} * (x{j} - m{j})" for j in range(i + 1)) + ", 2)" for i in range(first, _P))


def _with_whitening(groups: DataFrame) -> DataFrame:
    """Replace the covariances ``c<i>_<j>`` by ``w<i>_<j>``, the inverse of their Cholesky factor,
    and ``log_det``, the logarithm of their determinant."""
    def less(entry: str, products: list[str]) -> str:
        return f"({' - '.join([entry, *products])})"

    for j in range(_P):
        rest = {i: less(f"c{j}_{i}", [f"l{i}_{k} * l{j}_{k}" for k in range(j)])
                for i in range(j, _P)}
        groups = groups.selectExpr("*", f"sqrt(greatest({rest[j]}, 1e-12D)) AS l{j}_{j}")
        groups = groups.selectExpr("*", *[f"{rest[i]} / l{j}_{j} AS l{i}_{j}"
                                          for i in range(j + 1, _P)])
    for i in range(_P):
        groups = groups.selectExpr("*", f"1 / l{i}_{i} AS w{i}_{i}", *[
            less("0", [f"l{i}_{k} * w{k}_{j}" for k in range(j, i)]) + f" / l{i}_{i} AS w{i}_{j}"
            for j in range(i)])
    return groups.selectExpr(
        "group", "start", " + ".join(f"2 * ln(l{i}_{i})" for i in range(_P)) + " AS log_det",
        *_MEANS, *[f"w{i}_{j}" for i in range(_P) for j in range(i + 1)])


def _first_estimates(points: DataFrame) -> DataFrame:
    """Two starts per group: medians with spreads from quartiles, and plain means and variances."""
    aggregates = []
    for i in range(_P):
        aggregates += [f"percentile(round(x{i}, 2), array(0.25, 0.5, 0.75)) AS q{i}",
                       f"avg(x{i}) AS a{i}"]
    aggregates += [f"covar_pop(x{i}, x{j}) AS v{i}_{j}" for i, j in _PAIRS]
    both = points.groupBy("group").agg(*map(F.expr, aggregates))
    robust = both.selectExpr("group", "0 AS start", *[f"q{i}[1] AS m{i}" for i in range(_P)], *[
        (f"pow((q{i}[2] - q{i}[0]) / 1.349D, 2)" if i == j else "0D")
        + f" + {_LEAST[i, j]}D AS c{i}_{j}" for i, j in _PAIRS])
    plain = both.selectExpr("group", "1 AS start", *[f"a{i} AS m{i}" for i in range(_P)], *[
        f"v{i}_{j} + {_LEAST[i, j]}D AS c{i}_{j}" for i, j in _PAIRS])
    return _with_whitening(robust.union(plain))


def _concentrate(points: DataFrame, groups: DataFrame, share: float) -> DataFrame:
    """One step towards a smaller determinant: estimates from the ``share`` of each group that
    the last ones find nearest.

    Sums are kept per bin of distance, so one pass over the points finds the limit and the sums
    within it. A group has some hundreds of bins, whatever its size."""
    near = points.join(broadcast_if_small(groups), "group").selectExpr(
        "group", "start", *_MEANS, *[f"x{i} - m{i} AS d{i}" for i in range(_P)],
        f"floor(ln(1e-9D + {_squared_distance(0)}) / {_BIN}D) AS bin")
    sums = {f"s{i}": f"sum(d{i})" for i in range(_P)}
    sums |= {f"s{i}_{j}": f"sum(d{i} * d{j})" for i, j in _PAIRS}
    bins = near.groupBy("group", "start", *_MEANS, "bin").agg(
        F.expr("count(*) AS n"), *[F.expr(f"{s} AS {name}") for name, s in sums.items()])
    within = bins.groupBy("group", "start", *_MEANS).agg(
        F.expr(f"percentile(bin, {share}D, n) AS limit"),
        F.collect_list(F.struct("bin", "n", *sums)).alias("bins")).selectExpr(
        "group", "start", *_MEANS, "inline(filter(bins, b -> b.bin <= ceil(limit)))")
    total = within.groupBy("group", "start", *_MEANS).agg(
        F.expr("sum(n) AS n"), *[F.expr(f"sum({name}) AS {name}") for name in sums])
    return _with_whitening(total.selectExpr(
        "group", "start", *[f"m{i} + s{i} / n AS m{i}" for i in range(_P)],
        *[f"{_consistency(share)}D * (s{i}_{j} / n - s{i} / n * s{j} / n) + {_LEAST[i, j]}D"
          f" AS c{i}_{j}" for i, j in _PAIRS]))


def fit_groups(points: DataFrame, share: float = 0.75, steps: int = 10) -> DataFrame:
    """The centre and whitening of each ``group`` of ``points`` (``x0``, ``x1``, ...), as given by
    the ``share`` of its points whose covariance has the smallest determinant.

    Each of two starts takes up to ``steps`` steps, or until a determinant shrinks by no more than
    a hundredth on average; the start that ends lower counts.
    """
    spark = points.sparkSession
    points = write_table(points, spark, "text-rules-points")
    groups = write_table(_first_estimates(points), spark, "text-rules-groups")
    before = math.inf
    for _ in range(steps):
        groups = write_table(_concentrate(points, groups, share), spark, "text-rules-groups")
        now = groups.agg(F.avg("log_det")).first()[0] or 0.0
        if abs(before - now) < 1e-2:
            break
        before = now
    best = F.min_by(F.struct("log_det", *groups.columns[3:]), F.struct("log_det", "start"))
    return groups.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                lang_column: str = "lang", source_column: str = "source", least_words: int = 50,
                most_repeats: float = 0.5, farthest: float = 6.0,
                least_group: int = 60) -> DataFrame:
    """One row per document: its statistics, and whether it is fit for training.

    ``base_failed`` marks texts with fewer than ``least_words`` words or more than the share
    ``most_repeats`` of repeated ones. Of the others, ``kept`` is false where the statistics lie
    more than ``farthest`` standard deviations (``distance``) from the centre of their language
    and source, given the text's length. Centre and covariances come from the three quarters of
    a group that lie closest together, so poor texts don't widen what counts as usual.

    Sources with fewer than ``least_group`` documents that pass the limits are judged together,
    per language; where these are still too few, only the limits apply and ``distance`` is null.
    A null language or source is a value like any other. Repeated rows are judged each; null and
    empty texts fail the limits; an empty table gives no rows.
    """
    spark = docs.sparkSession
    counted = text_statistics(docs.select(
        F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"),
        F.col(source_column).alias("source"), F.col(text_column).alias("text")))
    stats = write_table(counted.selectExpr(
        "*", f"n_words < {least_words} OR n_repeat_words > {most_repeats}D * n_words AS base_failed",
        "to_json(struct(lang, source)) AS own"), spark, "text-statistics")

    def large_enough(rows: DataFrame, key: str) -> DataFrame:
        return broadcast_if_small(
            rows.where("not base_failed").groupBy(key).count()
            .where(F.col("count") >= least_group).select(key, F.lit(True).alias("large")))

    named = stats.join(large_enough(stats, "own"), "own", "left").selectExpr(
        "doc_id", *COUNTS, "base_failed",
        "CASE WHEN large THEN own ELSE to_json(struct(lang, true AS others)) END AS group",
        *[f"CASE WHEN NOT base_failed THEN {f} END AS x{i}" for i, f in enumerate(FEATURES)])
    model = fit_groups(named.where("not base_failed").join(
        large_enough(named, "group"), "group", "left_semi").select(
        "group", *[f"x{i}" for i in range(_P)]))
    return named.join(broadcast_if_small(model), "group", "left").selectExpr(
        "doc_id", *COUNTS, "base_failed", f"sqrt({_squared_distance(1)}) AS distance").selectExpr(
        "*", f"NOT base_failed AND ifnull(distance, 0D) <= {farthest}D AS kept")
