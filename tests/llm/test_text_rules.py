"""Text statistics against a plain version, and outliers among texts of one group."""

from __future__ import annotations

import random
import re
from collections import Counter

from waybill.llm.text_rules import COUNTS, judge_texts, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "b", "Éa", "#", " ", "  ", "\n", "\t", "\x0b", " ", "\U0001f600"],
                                 k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "a", "a b", "a b a b", "\n\n", "x\r\nx\r\nx", "|", "one two three " * 4000]
    rows = [(i, t, "en", None) for i, t in enumerate(texts)]
    got = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in text_statistics(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_unusual_texts_go_and_clean_ones_stay(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
             for _ in range(3000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize()

    rows = [(i, prose(rng.randint(60, 900)), "en", None if i % 3 else "a") for i in range(400)]
    rows += [(1000, prose(12000), "en", "a"), (1001, prose(30), "en", "a"), (1002, None, None, None),
             (1003, "again and again " * 60, "en", "a"), (None, prose(100), "xx", "rare")]
    # made-up junk, a sixth of the large group
    rows += [(2000 + i, prose(200).upper(), "en", None) for i in range(30)]
    rows += [(3000 + i, prose(200).replace(" ", " | "), "en", None) for i in range(30)]
    judged = judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(rows)
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {r[0] for r in rows[:400]} | {1000, None}
    assert {r["doc_id"] for r in judged if r["base_failed"]} == {1001, 1002, 1003}
    assert next(r for r in judged if r["doc_id"] is None)["distance"] is None


def test_an_empty_table_gives_no_rows(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
