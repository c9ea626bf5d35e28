"""Benchmark decontamination: find test passages in a corpus with a Wu-Manber multi-pattern search.

Words are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
Every run of ``window`` words of a benchmark item is a pattern, an item with fewer words is one
pattern. Texts and patterns are compared as their words with single spaces between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilim.llm.arrow_text import sliced
from kilim.session import materialize

WINDOW = 13
#: Benchmark text searched at once; each task holds the tables of one such block.
BLOCK_BYTES = 8 << 20
BLOCK = 8
TABLE_BITS = 21
MIX = np.uint64(0x9E3779B97F4A7C15)

_codes = np.arange(256)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
IS_WORD = ((LOWER >= 0x30) & (LOWER <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80)

SCHEMA = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def spaced_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of joined texts, each after one space, with a last space; the positions of the
    spaces before words; and the number of words before each text (and in all)."""
    word = IS_WORD[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    cuts = ends[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = word[cuts]
    kept = np.flatnonzero(word)
    starts = begins[kept]
    at = np.arange(len(kept)) + np.cumsum(starts)
    out = np.full((int(at[-1]) + 1 if len(at) else 0) + 1, 32, np.uint8)
    out[at] = LOWER[data[kept]]
    before = np.concatenate([[0], np.cumsum(begins)])[ends]
    return out, at[starts] - 1, before


class WuManber:
    """Search tables for byte patterns of at least ``length`` bytes.

    ``shift`` tells, for the hash of a block of text, how far the search may jump because no
    pattern has such a block nearer to the end of its first ``length`` bytes. Where it may not
    jump, the block and the first bytes select a bucket of patterns, which are then compared.
    """

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.length = length = min(map(len, patterns))
        self.block = block = min(BLOCK, length)
        heads = np.frombuffer(b"".join(p[:length] for p in patterns), np.uint8).reshape(-1, length)
        text = np.concatenate([np.zeros((len(heads), BLOCK), np.uint8), heads], axis=1)
        self.shift = np.full(1 << TABLE_BITS, length - block + 1, np.int32)
        for last in range(block - 1, length):
            tail = np.ascontiguousarray(text[:, last + 1 : last + 1 + BLOCK]).view("<u8")[:, 0]
            np.minimum.at(self.shift, self.slot(tail), length - 1 - last)
        first = np.ascontiguousarray(text[:, BLOCK : BLOCK + block]).copy()
        first = np.pad(first, ((0, 0), (BLOCK - block, 0))).view("<u8")[:, 0]
        self.buckets = defaultdict(list)
        for i, key in enumerate(self.key(tail, first).tolist()):
            self.buckets[key].append(i)
        self.keys = np.array(sorted(self.buckets), np.uint64)

    def cut(self, eight: np.ndarray) -> np.ndarray:
        """The last ``block`` of eight bytes."""
        return eight >> np.uint64(8 * (BLOCK - self.block))

    def slot(self, eight: np.ndarray) -> np.ndarray:
        return (self.cut(eight) * MIX) >> np.uint64(64 - TABLE_BITS)

    def key(self, last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.cut(last) * MIX ^ self.cut(first)

    def search(self, text: np.ndarray, stride: int = 512) -> Iterator[tuple[int, int]]:
        """(start, pattern number) of every occurrence. Every ``stride`` bytes have a search of
        their own, and all of them take their steps together."""
        padded = np.concatenate([np.zeros(BLOCK, np.uint8), text])
        eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))  # [i]: the bytes before text[i]
        at = np.arange(self.length, len(text) + 1, stride)
        until = np.minimum(at + stride, len(text) + 1)
        found = []
        while len(at):
            jump = self.shift[self.slot(eight[at])]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < until
            at, until = at[going], until[going]
        if not found:
            return
        at = np.concatenate(found)
        keys = self.key(eight[at], eight[at - self.length + self.block])
        near = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = self.keys[near] == keys
        whole = text.tobytes()
        for start, key in zip((at[same] - self.length).tolist(), keys[same].tolist()):
            for i in self.buckets[key]:
                if whole.startswith(self.patterns[i], start):
                    yield start, i


class Passages:
    """The word windows of benchmark items, ready for searching; short items have own tables."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            words = spaced_words(data, np.array([0, len(data)]))[0].tobytes().split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" " + b" ".join(words[i : i + window]) + b" "] |= {item} - {None}
        self.items = owners
        short = [p for p in owners if p.count(b" ") <= window]
        full = [p for p in owners if p.count(b" ") > window]
        self.tables = [WuManber(p) for p in (full, short) if p]

    def find(self, data: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[list], list[list]]:
        """For each text its number of words, merged spans of hit words, and items found."""
        text, spaces, before = spaced_words(data, ends)
        n = len(ends) - 1
        hits: list[list] = [[] for _ in range(n)]
        items: list[set] = [set() for _ in range(n)]
        for table in self.tables:
            found = list(table.search(text))
            starts = np.searchsorted(spaces, [s for s, _ in found])
            owner = np.searchsorted(before, starts, side="right") - 1
            for (_, i), first, doc in zip(found, starts.tolist(), owner.tolist()):
                pattern = table.patterns[i]
                last = first + pattern.count(b" ") - 2
                if last < before[doc + 1]:  # else it runs into the next text
                    hits[doc].append((first - int(before[doc]), last - int(before[doc])))
                    items[doc] |= self.items[pattern]
        return np.diff(before).tolist(), [merged(h) for h in hits], [sorted(i) for i in items]


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _search(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """Columns of ``docs`` but the last (the text), and what the texts hold of these items."""
    passages = docs.sparkSession.sparkContext.broadcast(items)
    kept = docs.columns[:-1]
    types = pa.schema([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Passages(passages.value, window)
        for batch in batches:
            for row, stop, data, ends in sliced(batch.column(len(kept))):
                own = [c.slice(row, stop - row) for c in batch.columns[:-1]]
                found = [pa.array(v, t) for v, t in zip(tables.find(data, ends), types.types)]
                yield pa.RecordBatch.from_arrays(own + found, names=[*kept, *types.names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(run, f"{schema}, {SCHEMA}")


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` words inside benchmark passages,
    ``spans`` of hit words (first and last, from 0) and ``items`` found (ids as sorted strings).

    The benchmark is a stated query set: it is sent to the tasks in blocks of at most
    ``block_bytes``, and every block is searched for in all texts. Texts need no shuffle.

    Null texts have no words. Null ids of documents are kept; items without an id mark words but
    aren't listed. Repeated rows are judged one by one. An empty benchmark hits nothing.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    asked = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    if blocks == 1:
        found = _search(own, [tuple(r) for r in asked.collect()], window)
    else:
        numbered = materialize(own.select(F.monotonically_increasing_id().alias("row"), "id", "text"), "texts")
        found = None
        for b in range(blocks):
            one = _search(numbered, [tuple(r) for r in asked.where(part == b).collect()], window)
            found = one if found is None else found.unionByName(one)
        found = found.groupBy("row").agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        start,
        lambda s, x: F.struct(
            F.greatest(s["last"], x["last"]).alias("last"),
            (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"] - 1, s["last"]))).alias("n"),
        ),
    )["n"]
    return found.select(F.col("id").alias(doc_id), "n_words", covered.alias("n_hit"), "spans", "items")


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many words of a document, and any at all, is inside passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
