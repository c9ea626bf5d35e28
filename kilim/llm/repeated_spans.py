"""Remove every passage of 400 bytes that a corpus holds more than once.

A suffix array of every byte would be many times the corpus. Here only some suffixes are indexed:
among the first 256 bytes of any 400-byte string, the place with the least hash of its next seven
bytes is the string's anchor. Equal strings have equal anchors at equal places, so they meet when
anchors are grouped by the 145 bytes that follow.

Where whole surroundings repeat, all strings of an anchor do. Elsewhere the surroundings are
compared in an index with levels: each new batch gets a suffix array, is scanned against all levels
for long matches, and levels of equal size merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilim.llm.arrow_text import utf8
from kilim.llm.piecewise_hash import WINDOW, rolling
from kilim.session import materialize

LENGTH = 400
#: Places of a string that can be its anchor.
PLACES = 256
BLOCK = LENGTH - PLACES + 1


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): the anchors of a text, each with the range of starts of its strings."""
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(starts + PLACES - 1, dtype=np.uint64)
    ranked = rolling(data)[WINDOW - 1 :][: len(at)].astype(np.uint64) << np.uint64(32) | at
    # least of each run of PLACES: the end of one block and the beginning of the next
    blocks = np.append(ranked, np.full(-len(ranked) % PLACES, 2**64 - 1, np.uint64)).reshape(-1, PLACES)
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(tails[:starts], heads[PLACES - 1 : PLACES - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return anchor[first], first, np.append(first[1:], starts) - 1


def find_anchors(docs: DataFrame) -> DataFrame:
    """(id, of, anchor, first, last, key, around) for every anchor of ``docs`` (id, of, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "of", "anchor", "first", "last", "key", "around"]
        for batch in batches:
            data, ends = utf8(batch.column(2))
            rows, found, keys, around = [], [], [], []
            for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                if b - a < LENGTH:
                    continue
                text = data[a:b]
                found.append(np.stack(anchors(text)))
                rows.append(np.full(found[-1].shape[1], row))
                whole = memoryview(text)
                for at, first, last in found[-1].T.tolist():
                    keys.append(xxhash.xxh3_64_intdigest(whole[at : at + BLOCK]))
                    around.append(xxhash.xxh3_128_digest(whole[first : last + LENGTH]))
            if rows:
                own = pa.array(np.concatenate(rows))
                spots = np.concatenate(found, axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, spots), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(around, pa.binary())], names=names
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, of long, anchor int, first int, last int, key long, around binary")


def surroundings(reps: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, of, anchor, first, last, key, text) with the bytes from the first to the last string."""
    spots = reps.groupBy("id", "of").agg(F.collect_list(F.struct("anchor", "first", "last", "key")).alias("spots")).alias("s")
    joined = docs.alias("d").join(spots, F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.of") == F.col("s.of"))).select("d.id", "d.of", "text", "spots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column(2))
            spots = batch.column(3)
            own = pa.array(np.repeat(np.arange(len(spots)), np.diff(np.asarray(spots.offsets))))
            anchor, first, last, key = spots.flatten().flatten()
            begins = ends[:-1][np.asarray(own)]
            cut = [data[a:b].tobytes() for a, b in zip((begins + np.asarray(first)).tolist(), (begins + np.asarray(last) + LENGTH).tolist())]
            whole = pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), anchor, first, last, key, pa.array(cut, pa.binary())], names=["id", "of", "anchor", "first", "last", "key", "text"])
            yield from (whole.slice(i, 5000) for i in range(0, len(whole), 5000))

    kind = docs.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"id {kind}, of long, anchor int, first int, last int, key long, text binary")


class Level:
    """Anchors with the bytes around them, in the order of the suffixes that begin at the anchors.

    ``after`` has the key and the bytes from the anchor on, ``before`` the key and the bytes before
    it, backwards. ``low`` to ``high`` is how far before the anchor its strings start. ``repeats``
    marks, for each such distance, whether the string was met elsewhere.
    """

    def __init__(self, row, key, before, after, low, high, repeats):
        self.parts = row, key, before, after, low, high, repeats
        self.row, self.key, self.before, self.after, self.low, self.high, self.repeats = self.parts

    def __len__(self) -> int:
        return len(self.row)

    def take(self, rows: np.ndarray) -> Level:
        return Level(*(p[rows] for p in self.parts))

    def sorted(self) -> Level:
        return self.take(np.argsort(self.after.view(f"S{self.after.shape[1]}")[:, 0], kind="stable"))

    @staticmethod
    def joined(levels: list[Level]) -> Level:
        return Level(*(np.concatenate(p) for p in zip(*(x.parts for x in levels))))


def read_level(batch: pa.RecordBatch, row: int) -> Level:
    anchor, first, last, key = (np.asarray(batch.column(c)).astype(np.int64) for c in ("anchor", "first", "last", "key"))
    n = len(key)
    head = key.astype(">i8").view(np.uint8).reshape(-1, 8)
    before, after = np.zeros((n, 8 + PLACES), np.uint8), np.zeros((n, 8 + LENGTH), np.uint8)
    before[:, :8] = after[:, :8] = head
    for i, (text, at) in enumerate(zip(batch.column("text").to_pylist(), (anchor - first).tolist())):
        left, right = np.frombuffer(text, np.uint8, at)[::-1], np.frombuffer(text, np.uint8, -1, at)[:LENGTH]
        before[i, 8 : 8 + at], after[i, 8 : 8 + len(right)] = left, right
    return Level(np.arange(row, row + n), key, before, after, anchor - last, anchor - first, np.zeros((n, PLACES), bool)).sorted()


def shared(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row of a sorted table has in common with the row before."""
    out = np.zeros(len(rows), np.int64)
    for i in range(1, len(rows), 1 << 14):
        part = rows[i - 1 : i + (1 << 14)]
        differ = part[1:] != part[:-1]
        out[i : i + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def scan(level: Level) -> None:
    """Mark every string of the level that another of its strings equals.

    Strings that start ``a`` bytes before their anchors are equal if they agree in ``a`` bytes
    before and the rest after them: neighbours in either order that share enough bytes do.
    """
    n = len(level)
    if n < 2:
        return
    after = shared(level.after)
    order = np.argsort(level.before.view(f"S{level.before.shape[1]}")[:, 0], kind="stable")
    before = shared(level.before[order])
    left = np.empty(n, np.int64)
    for a in range(int(level.low.min()), int(level.high.max()) + 1):
        left[order] = np.cumsum(before < 8 + a)
        here = np.flatnonzero((level.low <= a) & (level.high >= a))
        group = left[here] * (n + 1) + np.cumsum(after < 8 + LENGTH - a)[here]
        by = np.argsort(group, kind="stable")
        same = np.diff(group[by]) == 0
        level.repeats[here[by[1:][same]], a] = True
        level.repeats[here[by[:-1][same]], a] = True


def common_rows(a: Level, b: Level) -> tuple[np.ndarray, np.ndarray]:
    both = np.intersect1d(a.key, b.key)
    return np.flatnonzero(np.isin(a.key, both)), np.flatnonzero(np.isin(b.key, both))


def repeated_ranges(around: DataFrame) -> DataFrame:
    """(id, of, begin, end) of bytes in repeated strings, from ``surroundings`` dealt out by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: list[Level] = []
        rows, seen = [], 0
        for batch in batches:
            if not len(batch):
                continue
            new = read_level(batch, seen)
            rows.append(batch.select(["id", "of", "anchor"]))
            seen += len(batch)
            scan(new)
            for level in levels:
                mine, theirs = common_rows(new, level)
                if len(mine):
                    met = Level.joined([new.take(mine), level.take(theirs)]).sorted()
                    scan(met)
                    marks = dict(zip(met.row.tolist(), met.repeats))
                    for owner, at in ((new, mine), (level, theirs)):
                        owner.repeats[at] = np.stack([marks[i] for i in owner.row[at].tolist()])
            while levels and len(levels[-1]) <= len(new):
                new = Level.joined([levels.pop(), new]).sorted()
            levels.append(new)
        if not levels:
            return
        own = pa.Table.from_batches(rows).combine_chunks()
        anchor = np.asarray(own.column("anchor").combine_chunks())
        for level in levels:
            edges = np.diff(np.pad(level.repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            at, low = np.nonzero(edges == 1)
            high = np.nonzero(edges == -1)[1] - 1
            row = level.row[at]
            found = own.select(["id", "of"]).take(pa.array(row))
            found = found.append_column("begin", pa.array(anchor[row] - high)).append_column("end", pa.array(anchor[row] - low + LENGTH))
            yield from found.cast(pa.schema([*found.schema][:2] + [("begin", pa.int64()), ("end", pa.int64())])).to_batches()

    kind = around.schema["id"].dataType.simpleString()
    return around.repartition("key").mapInArrow(run, f"id {kind}, of long, begin long, end long")


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, content) of every document.

    A byte is removed if a 400-byte string around it also starts anywhere else in the corpus, in
    the same document too; all occurrences go. ``spans`` are the removed runs (begin, end), and
    ``content`` the bytes that stay, joined. Texts are compared as UTF-8 bytes and strings never cross documents.

    Null texts are empty. Rows without an id are documents of their own, and repeated rows repeat
    each other.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("of"), F.coalesce(text, F.lit("")).alias("text"))
    found = materialize(find_anchors(own), "anchors")
    # counts are combined before they are shuffled, so a passage in very many documents is no burden
    known = found.groupBy("key").count().where("count > 1").select("key")
    found = materialize(found.join(known, "key", "left_semi"), "repeated-anchors")
    kinds = found.groupBy("key", "around").agg(F.count("*").alias("m"), F.min(F.struct("id", "of", "anchor", "first", "last")).alias("one"))
    kinds = materialize(kinds, "surroundings")
    several = kinds.groupBy("key").count().where("count > 1").select("key")
    partly = repeated_ranges(surroundings(kinds.join(several, "key", "left_semi").select("one.*", "key"), own))
    wholly = found.join(kinds.where("m > 1").select("key", "around"), ["key", "around"], "left_semi")
    wholly = wholly.selectExpr("id", "of", "cast(first as long) as begin", f"cast(last + {LENGTH} as long) as end")
    spans = wholly.unionByName(partly).groupBy("id", "of").agg(F.collect_list(F.struct("begin", "end")).alias("spans")).alias("s")
    joined = own.alias("d").join(spans, F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.of") == F.col("s.of")), "left").select("d.id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, ends = utf8(batch.column(1))
            removed, spans, kept = [], [], []
            for a, b, found in zip(ends[:-1].tolist(), ends[1:].tolist(), batch.column(2)):
                marks = np.zeros(b - a + 1, np.int32)
                if found.is_valid:
                    begin, end = (np.asarray(x) for x in found.values.flatten())
                    np.add.at(marks, begin, 1)
                    np.add.at(marks, end, -1)
                gone = np.cumsum(marks)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                removed.append(int(gone.sum()))
                spans.append([{"begin": x, "end": y} for x, y in edges.tolist()])
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=[doc_id, "n_bytes", "n_removed", "spans", "content"]
            )

    kind = own.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"`{doc_id}` {kind}, n_bytes long, n_removed long, spans array<struct<begin:long,end:long>>, content binary")
