"""Near duplicates: documents that share most of their word shingles, found without loss.

A document is its set of distinct five-word shingles. Two documents are linked when their sets
overlap by at least three quarters of their union. The join runs in four steps:

1. An inverted index, dealt over tasks by shingle, finds the shingles that more than one set has.
   A set with more than a quarter of its shingles to itself can link with nothing and drops out.
2. Sets that agree in a random-order minimum are compared with one of their group. Linked ones
   share a component, and with it most of their answers.
3. Every remaining set lists its rarest shingles, of which two linked sets always share one.
   Lists that lie within one component are skipped whole; in the others, entries whose sizes or
   positions leave too little room for an overlap are skipped.
4. What is left in the lists is compared exactly: first with one set per list, then with one per
   component, and at last every pair that still lies in two components, so no link is lost.

Only documents with equal sets are taken as one before that, so groups of copies, however large,
cost one set per task. Sets and shingles are known by 64-bit and 48-bit hashes: among n sets, the
chance that any two different ones are taken as one is about n squared in 2**65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices
from waybill.llm.components import connected_components
from waybill.llm.row_keys import ROW_KEY, number_rows, one_row
from waybill.llm.words import mix, text_bytes, word_hashes
from waybill.sources.tables import write_table

WORDS = 5
SIMILAR, OF = 75, 100
SIGNATURES = 3
_KEPT_BYTES = 6
_WEIGHTS = mix(np.arange(11, 11 + WORDS, dtype=np.uint64)) | np.uint64(1)
_SALT = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, one text after another and sorted within each, and how
    many each text has. A text of fewer words is one shingle, one without words has none."""
    words, owner = word_hashes(*text_bytes(texts))
    per_text = np.bincount(owner, minlength=len(texts))
    rolled = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i, weight in enumerate(_WEIGHTS):
        rolled += words[i:i + len(rolled)] * weight
    rolled = mix(rolled)
    sets, at = [], 0
    for n in per_text.tolist():
        if n >= WORDS:
            sets.append(np.unique(rolled[at:at + n - WORDS + 1]))
        elif n:
            sets.append(mix((words[at:at + n] * _WEIGHTS[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(rolled[:0])
        at += n
    return np.concatenate(sets) if sets else rolled, np.array([len(s) for s in sets], np.int64)


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set; an empty set has 0."""
    keys = np.zeros(len(sizes), np.uint64)
    filled = sizes > 0
    if filled.any():
        starts = (np.cumsum(sizes) - sizes)[filled]
        keys[filled] = mix(np.add.reduceat(mix(shingles ^ _SALT), starts))
    return keys.view(np.int64)


def _blocks(target: np.ndarray, parts: int, keys: np.ndarray, sizes: np.ndarray,
            owner: np.ndarray, shingles: np.ndarray, extra: np.ndarray | None = None):
    """Entries of an index dealt over ``parts``: per part a row with the sets it has entries of,
    how many of each, and the entries themselves."""
    order = np.argsort(target * len(keys) + owner, kind="stable")
    counts = np.bincount(target, minlength=parts)
    edges = np.concatenate([[0], np.cumsum(counts)])
    rows = []
    for part in np.flatnonzero(counts).tolist():
        own = order[edges[part]:edges[part + 1]]
        sets, number = np.unique(owner[own], return_counts=True)
        packed = np.ascontiguousarray(shingles[own]).view(np.uint8).reshape(-1, 8)
        rows.append((part, keys[sets].tobytes(), sizes[sets].astype(np.int32).tobytes(),
                     number.astype(np.int32).tobytes(), packed[:, :_KEPT_BYTES].tobytes(),
                     b"" if extra is None else extra[own].astype(np.int32).tobytes()))
    return [list(c) for c in zip(*rows)] if rows else None


_BLOCK = "part int, keys binary, sizes binary, numbers binary, shingles binary, sets binary"


def _entries(batches) -> tuple[np.ndarray, ...]:
    """The entries of all blocks dealt to one task: set key, set size, shingle, number of sets."""
    parts = [b.column(i).to_pylist() for b in batches for i in range(1, 6)]
    columns = [b"".join(x for p in parts[i::5] for x in p) for i in range(5)]
    keys, sizes, numbers, packed, extra = columns
    numbers = np.frombuffer(numbers, np.int32)
    wide = np.zeros((len(packed) // _KEPT_BYTES, 8), np.uint8)
    wide[:, :_KEPT_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _KEPT_BYTES)
    return (np.repeat(np.frombuffer(keys, np.int64), numbers),
            np.repeat(np.frombuffer(sizes, np.int32), numbers),
            wide.view(np.uint64).ravel(), np.frombuffer(extra, np.int32))


def _linkable_sets(docs: DataFrame, parts: int) -> DataFrame:
    """Sets that may link with another: ``key, size, shingles, rarest, rooms``.

    ``shingles`` are those that other sets have too, sorted; ``rarest`` are the ones it is listed
    under, and ``rooms`` how many shingles of the set come from each of them on, rarest first."""
    def indexing():
        done: set[int] = set()

        def work(part):
            shingles, sizes = shingle_sets(part.column("text"))
            keys = set_keys(shingles, sizes)
            new = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if sizes[i] and key not in done:
                    done.add(key)
                    new[i] = True
            owner = np.repeat(np.arange(len(sizes)), sizes)
            shingles, owner = shingles[new[owner]], owner[new[owner]]
            low = shingles & np.uint64((1 << 8 * _KEPT_BYTES) - 1)
            target = (shingles >> np.uint64(40)) % np.uint64(parts)
            return _blocks(target.astype(np.int64), parts, keys, sizes, owner, low)
        return work

    def shared(batches):
        keys, sizes, shingles, _ = _entries(list(batches))
        ordered = np.sort(shingles)
        often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(often):
            return
        place = np.minimum(np.searchsorted(often, shingles), len(often) - 1)
        hit = often[place] == shingles
        keys, sizes, place = keys[hit], sizes[hit], place[hit]
        order = np.lexsort((keys, place))
        keys, sizes, place = keys[order], sizes[order], place[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (place[1:] != place[:-1])
        keys, sizes, place = keys[first], sizes[first], place[first]
        held = np.bincount(place, minlength=len(often))
        more = held[place] > 1
        keys, sizes, place = keys[more], sizes[more], place[more]
        own, at, owner = np.unique(keys, return_index=True, return_inverse=True)
        target = (own.view(np.uint64) % np.uint64(parts)).astype(np.int64)[owner]
        block = _blocks(target, parts, own, sizes[at], owner, often[place], held[place])
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(
                block, _BLOCK_ARROW)], schema=_BLOCK_ARROW)

    def linkable(batches):
        keys, sizes, shingles, held = _entries(list(batches))
        order = np.lexsort((shingles, held, keys))
        keys, sizes, shingles = keys[order], sizes[order], shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(
            keys) else np.zeros(0, int)
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            size = int(sizes[a])
            listed = b - a + 1 - -(-SIMILAR * size // OF)
            if listed > 0:
                rows.append((int(keys[a]), size, np.sort(shingles[a:b]).tobytes(),
                             shingles[a:a + listed].view(np.int64).tolist(),
                             list(range(b - a, b - a - listed, -1))))
            if len(rows) == 1000:
                yield _table(rows)
                rows = []
        if rows:
            yield _table(rows)

    blocks = map_slices(docs, _BLOCK, indexing).repartitionById(parts, "part")
    again = blocks.mapInArrow(shared, _BLOCK).repartitionById(parts, "part")
    return again.mapInArrow(linkable, _SETS)


_BLOCK_ARROW = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in (
    "keys", "sizes", "numbers", "shingles", "sets"))])
_SETS = "key long, size int, shingles binary, rarest array<long>, rooms array<int>"
_SETS_ARROW = pa.schema([("key", pa.int64()), ("size", pa.int32()), ("shingles", pa.binary()),
                         ("rarest", pa.list_(pa.int64())), ("rooms", pa.list_(pa.int32()))])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), _SETS_ARROW)], schema=_SETS_ARROW)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs of keys ``a, b`` whose sets are similar enough."""
    def start():
        def work(part):
            a, b, *rest = (c.to_pylist() for c in part.columns)
            similar = []
            for own, other, size, other_size in zip(*rest):
                both = np.concatenate([np.frombuffer(own, np.uint64),
                                       np.frombuffer(other, np.uint64)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                similar.append(OF * common >= SIMILAR * (size + other_size - common))
            return ([x for x, ok in zip(a, similar) if ok], [x for x, ok in zip(b, similar) if ok])
        return work

    own = sets.select(F.col("key").alias("a"), F.col("shingles").alias("own"),
                      F.col("size").alias("own_size"))
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("other"),
                        F.col("size").alias("other_size"))
    compared = pairs.join(own, "a").join(other, "b").select(
        "a", "b", "own", "other", "own_size", "other_size")
    return map_slices(compared, "a long, b long", start)


def _signature_pairs(sets: DataFrame) -> DataFrame:
    """Each set beside the smallest key among those with the same minimum in some random order."""
    def start():
        salts = mix(np.arange(101, 101 + SIGNATURES, dtype=np.uint64))

        def work(part):
            keys, signatures = [], []
            for key, shingles in zip(*(c.to_pylist() for c in part.columns)):
                held = np.frombuffer(shingles, np.uint64)
                keys += [key] * SIGNATURES
                signatures += [int(mix(held ^ s).min().view(np.int64)) for s in salts]
            return keys, signatures
        return work

    signed = map_slices(sets.select("key", "shingles"), "key long, signature long", start)
    signed = write_table(signed, sets.sparkSession, "near-signatures")
    heads = signed.groupBy("signature").agg(F.min("key").alias("a"))
    return signed.join(heads, "signature").where("key <> a").select(
        "a", F.col("key").alias("b")).distinct()


def _listed_pairs(sets: DataFrame, components: DataFrame,
                  heads: tuple[str, ...] | None) -> DataFrame:
    """Pairs of sets of different components that share one of their rarest shingles and whose
    sizes and positions there leave room for enough overlap.

    With ``heads``, sets are paired only with one set of each list (``shingle``), or of each
    component in it, so the number of pairs does not grow with the square of a group's size."""
    entries = (
        sets.join(components, F.col("key") == F.col("node"), "left")
        .select("key", "size", F.coalesce("component", "key").alias("component"),
                F.arrays_zip("rarest", "rooms").alias("listed"))
        .select("key", "size", "component", F.inline("listed").alias("shingle", "room")))
    mixed = entries.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    entries = write_table(entries.join(mixed.select("shingle"), "shingle"), sets.sparkSession,
                          "near-lists")
    others = entries
    if heads:
        others = entries.groupBy(*heads).agg(
            F.max(F.struct("room", "key", "size", F.col("component").alias("of"))).alias("head")
        ).select("shingle", "head.room", "head.key", "head.size", F.col("head.of").alias("component"))
    others = others.select("shingle", *(F.col(c).alias(f"other_{c}")
                                        for c in ("key", "size", "component", "room")))
    overlap = F.least("room", "other_room")
    return (
        entries.join(others, "shingle")
        .where("component <> other_component" if heads else
               "key < other_key and component <> other_component")
        .where(OF * overlap >= SIMILAR * (F.col("size") + F.col("other_size") - overlap))
        .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b"))
        .distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. A null text or one without words has no shingles and links with nothing, nor does a
    row with a null id; documents of fewer than five words link when their words are the same.
    A-Z count as a-z. An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def keyed():
        def work(part):
            shingles, sizes = shingle_sets(part.column("text"))
            return part.column("doc_id"), sizes, set_keys(shingles, sizes)
        return work

    kind = rows.schema["doc_id"].dataType.simpleString()
    members = write_table(map_slices(rows, f"doc_id {kind}, n_shingles long, key long", keyed),
                          spark, "near-members")
    sets = write_table(_linkable_sets(rows.select("text"), parts), spark, "near-sets")
    links = write_table(_linked(_signature_pairs(sets), sets), spark, "near-links")
    components = connected_components(links)
    for heads in (("shingle",), ("shingle", "component"), None):
        more = write_table(_linked(_listed_pairs(sets, components, heads), sets), spark,
                           "near-links")
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links)

    grouped = members.where("n_shingles > 0 and doc_id is not null").join(
        components, F.col("key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("root"))
    smallest = write_table(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")),
                           spark, "near-components")
    alone = members.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", "n_shingles", "component_id").union(
        alone)


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         key_column: str | None = None) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of each group one row with the smallest id stays, or any where all ids are null. Ids may
    repeat. ``key_column`` names a column of a stored table that differs in every row; without
    one, rows are numbered in a written copy. Documents without words all stay.
    """
    if key_column is None:
        return drop_near_duplicates(number_rows(docs), id_column, text_column, ROW_KEY).select(
            docs.columns)
    groups = near_duplicates(docs, key_column, text_column).select(
        F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(F.col(key_column).alias("key"), F.col(id_column).alias("id"))
    kept = groups.join(ids, "key").groupBy("component_id").agg(
        one_row("key", "id", "smallest").alias(key_column)).select(key_column)
    return docs.join(kept, key_column, "left_semi").select(docs.columns)
