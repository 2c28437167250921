"""Operators on texts against plain versions, with odd rows: nulls, empty and very long texts,
repeated rows and extra columns. All texts and identifiers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from waybill.llm import (byte_pairs, exact_dedup, language, near_duplicates, packing,
                         personal_data, quality, token_counts)

ODD = ["", None, " \n ", "One two", "one TWO", "a" * 5000, "x <|endoftext|> y", "日本語　の\n\n文 é",
       "it's  'sfoo !?'s\t\t\tz \r\n", "\x1c\x1d ΑΣ ΣΑΣ. İx", "word " * 3000]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1, "k") for i, t in enumerate(ODD)] + [(3, "One two", "en", 1, "k")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, key long, component string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_token_ids_are_the_library_s(docs, none):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == want[row["doc_id"]]
        assert row["text"] == library.decode(want[row["doc_id"]], skip_special_tokens=False)
    counts = token_counts.count_tokens(docs, path).collect()
    assert all(r["n_tokens"] == len(want[r["doc_id"]]) for r in counts)
    assert token_counts.count_tokens(none, path).count() == 0


def test_packing_is_gapless_and_complete(docs, none):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    want = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1
               for t in [*ODD, "One two"])
    assert sum(r["length"] for r in rows) == want
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(by_sequence) == -(-want // 512)
    assert packing.pack_documents(none, path).count() == 0


def test_swaps_empty_sequences_that_best_fit_leaves():
    bins = packing.Bins(10)
    for content in ((6, 2), (6, 2), (4,)):
        bins.change(content, 1)
    bins.improve()
    assert sum(bins.count.values()) == 2
    assert sorted(x for b, n in bins.count.items() for x in b * n) == [2, 2, 4, 6, 6]


def test_swaps_go_on_until_none_helps():
    rng = random.Random(1)
    lengths = Counter(rng.randint(600, 760) for _ in range(3000))
    bins = packing.Bins(2048)
    bins.fill(lengths)
    before = sum(bins.count.values())
    bins.improve()
    held = Counter()
    for content, n in bins.count.items():
        assert sum(content) <= 2048
        held.update({length: content.count(length) * n for length in set(content)})
    assert held == lengths
    assert sum(bins.count.values()) < 1030 < before


def test_exact_copies_stay_once(docs, none):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(ODD) + 1
    groups = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows}
    assert groups[1] == groups[0] == (0, 2)
    assert groups[3] == groups[4] == (3, 3)
    digest = hashlib.sha256(b"one two").hexdigest()
    assert {r["text_sha256"] for r in rows if r["doc_id"] == 4} == {digest}
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def test_near_duplicates_match_brute_force(spark, docs, none):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [t or "" for t in ODD]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_personal_data_spans():
    text = "Mail jo.doe@mail.example.org or +49 (30) 1234-5678, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111"
    found = [(k, text[a:b]) for k, a, b in personal_data.spans(text)]
    assert found == [("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.25"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    hidden = {"write jo (at) mail (dot) org now": "jo (at) mail (dot) org",
              "write jo at mail dot org now": "jo at mail dot org",
              "ｊｏ＠mail.org ok": "ｊｏ＠mail.org",
              "call plus four nine three zero one two three four five six seven eight now":
              "plus four nine three zero one two three four five six seven eight"}
    for text, want in hidden.items():
        assert [text[a:b] for _, a, b in personal_data.spans(text)] == [want]
    for clean in ("meet at noon dot dot dot", "one two three", "Россия 2023", "a@b", "1.2.3"):
        assert personal_data.spans(clean) == []


@pytest.mark.parametrize("text, want", [
    ("call plus 49 30 1234567 now", "plus 49 30 1234567"),
    ("call +49 30 five 551234 now", "+49 30 five 551234"),
    ("call +49 30 5512 four", "+49 30 5512 four"),
    ("from 10.0.0.seven today", "10.0.0.seven"),
    ("write jo(at)mail.org now", "jo(at)mail.org"),
    ("write jo@mail[dot]org now", "jo@mail[dot]org"),
    ("write jo@mail dot org now", "jo@mail dot org"),
])
def test_each_disguise_is_undone_when_it_is_the_only_one(text, want):
    # identifiers made up for the test
    found = personal_data.spans(text)
    assert [text[s.start:s.end] for s in found] == [want]
    assert want not in personal_data.masked(text, found)


def test_digit_words_in_old_spelling_stay_text():
    assert personal_data.spans("one ſix, fıve and ſeven") == []


def test_personal_data_takes_linear_time_and_keeps_columns(docs, none):
    assert personal_data.plain_spans("a" * 10 ** 6 + "1" * 10 ** 6 + "." * 10 ** 5) == []
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert personal_data.find_personal_data(none).count() == 0


def test_language_and_quality_on_held_out_rows(spark, sf001, docs, none):
    from pyspark.sql import functions as F

    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    odd_ids = F.col("doc_id") % 4 == 1
    model = language.fit_languages(corpus.where(~odd_ids))
    guessed = language.identify_languages(corpus.where(odd_ids), model).join(
        corpus.select("doc_id", "lang"), "doc_id")
    assert guessed.where("lang = lang_pred").count() > 0.97 * guessed.count()
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert rows[0]["lang_pred"] == rows[1]["lang_pred"] == rows[2]["lang_pred"] == "und"

    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    labelled = corpus.join(labels, "doc_id")
    voters = quality.fit_voters(corpus.where(~odd_ids), labels, label_column="quality")
    scored = quality.score_quality(labelled.where(odd_ids), voters).join(labels, "doc_id")
    right = scored.where((F.col("score") >= 0.7) == (F.col("quality") == 1)).count()
    assert right > 0.95 * scored.count()
    assert quality.score_quality(docs, voters).where("score between 0 and 1").count() == 12
    assert quality.score_quality(none, voters).count() == 0


def test_languages_are_learned_behind_a_shared_header(spark, sf001):
    from pyspark.sql import functions as F

    corpus = spark.read.parquet(f"{sf001}/documents.parquet").where(F.length("text") > 300)
    header = "this page was sent to you by the archive, see there for the terms of use. " * 10
    corpus = corpus.withColumn("text", F.concat(F.lit(header), "text"))
    held = F.col("doc_id") % 4 == 1
    guessed = language.identify_languages(
        corpus.where(held), language.fit_languages(corpus.where(~held))).join(
        corpus.select("doc_id", "lang"), "doc_id")
    assert guessed.where("lang = lang_pred").count() > 0.97 * guessed.count()
