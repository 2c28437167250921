"""Near duplicates among vectors, components, and web archives, against plain versions."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pytest

from waybill.llm import vector_duplicates, warc
from waybill.llm.components import connected_components


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    vectors = np.vstack([centres, centres[:60] + rng.normal(size=(60, 16)) * 0.1,
                         np.repeat(centres[:1], 40, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16),
           (1004, [None] * 16), (1005, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in vector_duplicates.vector_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
        shards=2).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    found = sum(got[i]["n_links"] for i in range(len(rows)))
    assert 0.9 * (near.sum() - len(rows)) <= found <= near.sum() - len(rows)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert got[249]["component_id"] == 0 and not got[249]["kept"]


def test_a_large_group_is_counted_without_storing_its_pairs(spark):
    rng = np.random.default_rng(4)
    group = rng.normal(size=16) + rng.normal(size=(1500, 16)) * 0.02
    lone = rng.normal(size=(300, 16))
    vectors = np.vstack([group, group[:10], lone, lone[:50] * 1.5])
    got = vector_duplicates.vector_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"),
        shards=2).orderBy("vec_id").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    found = got["n_links"].to_numpy()
    assert (found <= true).all() and ((found > 0) == (true > 0)).all()
    assert found.sum() >= 0.98 * true.sum()
    assert (got["component_id"][:1510] == 0).all()


def test_empty_tables_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_duplicates.vector_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, [1.0, 0.0]), (7, [1.0, 0.0]), (9, [0.0, 1.0])]
    got = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(7, 1, 7, True), (7, 1, 7, True), (9, 0, 9, True)]


def test_labels_joined_in_any_order_name_the_components():
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 400, (2, 300))
    labels = np.arange(400)
    for at in range(0, 300, 7):
        labels = vector_duplicates.join_labels(labels, a[at:at + 7], b[at:at + 7])
    plain = list(range(400))
    for x, y in zip(a.tolist(), b.tolist()):
        low, high = sorted((plain[x], plain[y]))
        plain = [low if p == high else p for p in plain]
    assert labels.tolist() == plain


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randint(1, 500), rng.randint(1, 500)) for _ in range(250)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(None, 3), (7, 7)]
    root: dict[int, int] = {}
    for a, b in links:
        if a and b and a != b:
            low, high = sorted((root.setdefault(a, a), root.setdefault(b, b)))
            root = {k: low if v == high else v for k, v in root.items()}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == root


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None),
             (4, "u", ""), (5, "u", "a\0b\r\n\r\nWARC/1.1\r\n")]
    folder = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                        folder)
    rows = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r["kind"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3),
        5: ("response", None)}
    assert bytes(rows[5]["payload"]) == pages[4][2].encode()
    assert rows[2]["payload_bytes"] == len("<p>é</p>".encode())


def test_reading_goes_on_after_damage():
    members = [warc.record_bytes(i, "u", bytes([65 + i]) * 500, None, "1970-01-01T00:00:00Z")
               for i in range(4)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255  # a byte damaged on purpose
    data = members[0] + bytes(broken) + members[2] + b"junk" + members[3][:40]
    records = list(warc.read_archive(data))
    assert [r.kind for r in records] == ["response", "quarantined", "response", "quarantined"]
    gap = records[1]
    assert (gap.start, gap.end) == (len(members[0]), len(members[0]) + len(broken))
    assert records[-1].end == len(data)


def plain_records(count: int) -> list[bytes]:
    return [gzip.decompress(warc.record_bytes(
        i, "u", random.Random(i).randbytes(3000), None, "1970-01-01T00:00:00Z"))
        for i in range(count)]


def test_records_beside_a_damaged_one_in_the_same_member_are_recovered():
    plain = plain_records(40)
    plain[7] = plain[7][:-9] + b"?" + plain[7][-8:]  # a byte damaged on purpose
    after = warc.record_bytes(99, "u", b"next", None, "1970-01-01T00:00:00Z")
    data = gzip.compress(b"".join(plain)) + after
    records = list(warc.read_archive(data))
    assert [i for i, r in enumerate(records) if r.kind == "quarantined"] == [7]
    gap = (len(b"".join(plain[:7])), len(b"".join(plain[:8])))
    assert (records[7].inner_start, records[7].inner_end) == gap
    assert len(records) == 41 and records[-1].payload == b"next"


@pytest.mark.parametrize("level", [0, 6])
def test_a_member_is_read_up_to_where_it_breaks(level):
    plain = plain_records(40)
    packed = gzip.compress(b"".join(plain), level)
    after = warc.record_bytes(99, "u", b"next", None, "1970-01-01T00:00:00Z")
    cut = [r.payload for r in warc.read_archive(packed[:len(packed) // 2])
           if r.kind != "quarantined"]
    assert 15 <= len(cut) <= 20
    broken = bytearray(packed)  # a stretch damaged on purpose
    broken[len(packed) // 2:len(packed) // 2 + 50] = bytes(50)
    records = list(warc.read_archive(bytes(broken) + after))
    sound = [r.payload for r in records if r.kind == "response"]
    assert sound[:len(cut)] == cut and sound[-1] == b"next"
    assert len(set(sound)) == len(sound) and len(records) > len(sound)


def test_a_wrong_checksum_without_a_damaged_record_condemns_the_member():
    packed = bytearray(gzip.compress(b"".join(plain_records(3))))
    packed[-6] ^= 1  # damaged on purpose
    record, = warc.read_archive(bytes(packed))
    assert (record.kind, record.start, record.end) == ("quarantined", 0, len(packed))


def test_archives_are_bounded_by_their_bytes_and_may_be_empty(spark, scratch_dir):
    schema = "page_id long, url string, html string"
    pages = spark.range(0, 3000, 1, 1).selectExpr(
        "id as page_id", "'u' as url", "repeat(sha2(string(id), 256), 100) as html")
    warc.write_archives(pages, f"{scratch_dir}/many", file_bytes=1)
    read = warc.read_archives(spark, f"{scratch_dir}/many")
    assert read.where("kind = 'response' and payload_bytes = 6400").count() == 3000
    assert read.groupBy("path").agg({"payload_bytes": "sum"}).where(
        "`sum(payload_bytes)` > 8 * 1024 * 1024").count() == 0
    assert read.select("path").distinct().count() > 1
    warc.write_archives(spark.createDataFrame([], schema), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_search_widens_until_small_groups_are_found_too():
    class Narrow:
        """Finds the nearest rows, but no single close row unless the beam is wide."""

        BEAM = 32

        def __init__(self, vectors):
            self.vectors = vectors

        def search(self, queries, beam):
            near = queries @ self.vectors.T
            lone = (near >= 0.9).sum(1) == 1
            if beam < 128:
                near[lone] = np.where(near[lone] >= 0.9, -2, near[lone])
            ids = np.argsort(-near, axis=1)[:, :beam]
            return ids, np.take_along_axis(near, ids, 1)

    axes = np.eye(61, dtype=np.float32)
    graph = Narrow(np.vstack([np.repeat(axes[:1], 2000, axis=0), axes[1:]]))
    queries = np.vstack([np.repeat(axes[:1], 30, axis=0), axes[1:]])
    who = np.concatenate([w for w, _ in vector_duplicates.close_rows(graph, queries, 0.9, 0.98)])
    assert np.bincount(who, minlength=90).tolist() == [2000] * 30 + [1] * 60
