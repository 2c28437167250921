"""Packing tokenized documents into sequences of one length with as little room left as can be."""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices
from waybill.llm.encoding import lower_word_encoder
from waybill.sources.tables import write_table


class Bins:
    """Sequences by their content: how many hold the same lengths.

    Its size depends on the number of distinct lengths, never on the number of documents."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.count: Counter[tuple[int, ...]] = Counter()
        self.by_room: dict[int, set[tuple[int, ...]]] = defaultdict(set)

    def room(self, bin_: tuple[int, ...]) -> int:
        return self.capacity - sum(bin_)

    def change(self, bin_: tuple[int, ...], by: int) -> None:
        if not bin_:
            return
        self.count[bin_] += by
        if self.count[bin_]:
            self.by_room[self.room(bin_)].add(bin_)
        else:
            del self.count[bin_]
            self.by_room[self.room(bin_)].discard(bin_)

    def fill(self, lengths: dict[int, int]) -> None:
        """Place the longest first, each where it leaves the least room."""
        for length in sorted(lengths, reverse=True):
            left = lengths[length]
            rooms = sorted(r for r, held in self.by_room.items() if held and r >= length)
            for room in rooms:
                while left and room >= length and self.by_room[room]:
                    bin_ = min(self.by_room[room])
                    each = min(room // length, left)
                    n = min(self.count[bin_], left // each)
                    self.change(bin_, -n)
                    self.change(bin_ + (length,) * each, n)
                    left -= n * each
            each = self.capacity // length
            if left >= each:
                self.change((length,) * each, left // each)
            self.change((length,) * (left % each), 1)

    def improve(self) -> None:
        """Exchange documents between underfull sequences until some are empty.

        Each step fills a sequence up further with a document of an emptier one, in exchange for
        none, one or two smaller ones of its own, which raises the sum of squared fills. Steps
        apply to all sequences of equal content at once. It ends when no fewer sequences could
        hold everything, or when no exchange helps any sequence."""
        total = sum(sum(b) * n for b, n in self.count.items())
        spare = sum(self.count.values()) + (-total // self.capacity)
        self.lengths = sorted({length for b in self.count for length in b})
        self.holders = {length: [] for length in self.lengths}
        for bin_ in self.count:
            self._list(bin_)
        moved = True
        while moved:
            moved = False
            for full in sorted((b for r, held in self.by_room.items() if r for b in held),
                               key=lambda b: (self.room(b), b)):
                while self.count[full] and (step := self._exchange(full)):
                    if spare <= 0:
                        return
                    other, fuller, emptier = step
                    n = self.count[full] // 2 if other == full else min(
                        self.count[full], self.count[other])
                    spare -= 0 if emptier else n
                    for bin_, by in ((full, -n), (other, -n), (fuller, n), (emptier, n)):
                        if by > 0 and not self.count[bin_]:
                            self._list(bin_)
                        self.change(bin_, by)
                    moved = True

    def _list(self, bin_: tuple[int, ...]) -> None:
        """Enter a content under each length it holds, the emptiest first."""
        for length in set(bin_):
            heapq.heappush(self.holders[length], (sum(bin_), bin_))

    def _emptiest(self, length: int, beside: tuple[int, ...]) -> tuple[int, ...] | None:
        """The emptiest content with a document of this length in another sequence than one with
        the content ``beside``."""
        heap, aside, found = self.holders[length], None, None
        while heap and not found:
            bin_ = heap[0][1]
            if not self.count[bin_] or bin_ == beside and self.count[bin_] < 2:
                entry = heapq.heappop(heap)
                aside = entry if bin_ == beside and self.count[bin_] else aside
            else:
                found = bin_
        if aside:
            heapq.heappush(heap, aside)
        return found

    def _exchange(self, full: tuple[int, ...]
                  ) -> tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]] | None:
        """The move, one-for-one or two-for-one exchange that fills ``full`` up most: the content
        of the other sequence, and both contents afterwards."""
        room, fill, own = self.room(full), sum(full), sorted(set(full))
        given = [(), *((x,) for x in own), *(
            (x, y) for x, y in combinations_with_replacement(own, 2) if x != y or full.count(x) > 1)]
        best = (0, (), 0, ())
        for out in given:
            size = sum(out)
            for at in range(bisect_right(self.lengths, size + room) - 1, -1, -1):
                gain = self.lengths[at] - size
                if gain <= best[0]:
                    break
                other = self._emptiest(self.lengths[at], full)
                if other and sum(other) < fill + gain:
                    best = (gain, out, self.lengths[at], other)
                    break
            if best[0] == room:
                break
        gain, out, got, other = best
        if not gain:
            return None
        a, b = Counter(full), Counter(other)
        a.subtract(out)
        a[got] += 1
        b.update(out)
        b[got] -= 1
        return other, *(tuple(sorted(c.elements(), reverse=True)) for c in (a, b))


@dataclass(frozen=True)
class Plan:
    """Where the documents of each length go, as runs of equal places.

    Document ``first + k`` of a length goes into sequence ``sequence + k`` at ``offset``."""

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, bins: Bins) -> Plan:
        taken: Counter[int] = Counter()
        runs, base = [], 0
        for content, n in sorted(bins.count.items(), reverse=True):
            offset = 0
            for length in content:
                runs.append(((length << 40) + taken[length], base, offset))
                taken[length] += n
                offset += length
            base += n
        keys, sequence, offsets = np.array(sorted(runs), np.int64).reshape(-1, 3).T
        return cls(keys, sequence, offsets)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 40) + rank
        run = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequence[run] + key - self.keys[run], self.offset[run]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text", checksums: bool = False,
                 key_column: str | None = None) -> DataFrame:
    """The token ids of every document, ended by ``end_id``, in pieces of at most ``capacity``:
    ``doc_id, piece, start, length, ids`` with ids as little-endian 32-bit integers, or with
    their ``ids_crc32`` alone where only ``checksums`` are wanted. ``key_column``, if given, comes
    last."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id"] + ([key_column] if key_column else [])

    def start():
        encode = lower_word_encoder(vocabulary).encode

        def work(part):
            owners, pieces, starts, lengths, parts = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                ids = encode(text or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    owners.append(row)
                    pieces.append(n)
                    starts.append(at // 4)
                    part_ids = ids[at:at + 4 * capacity]
                    lengths.append(len(part_ids) // 4)
                    parts.append(zlib.crc32(part_ids) if checksums else part_ids)
            doc, *key = [part.column(name).take(pa.array(owners, pa.int64())) for name in names]
            return doc, pieces, starts, lengths, parts, *key
        return work

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       *names[1:])
    kinds = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in names]
    last = "ids_crc32 long" if checksums else "ids binary"
    return map_slices(rows, ", ".join([kinds[0], "piece int, start long, length long", last,
                                       *kinds[1:]]), start)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text",
                   key_column: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, as few as it can.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents longer than a sequence are cut, into full pieces and a last one. A null or empty
    text is the end token alone; repeated rows are packed each; an empty table gives no rows.
    Where ids are missing or repeated, ``key_column`` may name a column that tells the rows apart;
    it is then returned as well.

    Sequences are planned from the number of pieces of each length, which is bounded by
    ``capacity``. Pieces of one length are interchangeable: each takes the place of its rank
    among them. Ranks are counted in many small groups, so a length that a third of all rows
    share is spread over tasks.
    """
    spark = docs.sparkSession

    stored = write_table(token_pieces(docs, vocabulary, end_id, capacity, id_column, text_column,
                                      checksums=True, key_column=key_column), spark,
                         "packing-pieces")

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = stored.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = spread.groupBy("length", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    firsts = sizes.select("length", "bucket", (before - F.col("count")).alias("first"))

    bins = Bins(capacity)
    bins.fill({r["length"]: r["n"] for r in
               stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()})
    bins.improve()
    plan = spark.sparkContext.broadcast(Plan.of(bins))

    in_group = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = spread.withColumn("place", F.row_number().over(in_group) - 1).join(
        firsts, ["length", "bucket"]).select(
        *stored.columns, (F.col("first") + F.col("place")).alias("rank"))

    def placing():
        places = plan.value.place
        return lambda part: (*part.columns[:5], *places(
            part.column("length").to_numpy(), part.column("rank").to_numpy()), *part.columns[5:-1])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in stored.schema]
    return map_slices(ranked, ", ".join([*fields[:5], "sequence_id long, offset long", *fields[5:]]),
                      placing)
