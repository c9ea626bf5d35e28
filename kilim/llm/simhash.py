"""SimHash near-duplicates: fingerprints a few bits apart, found with sharded BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilim.llm.arrow_text import utf8
from kilim.operators.components import connected_components
from kilim.session import materialize

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: A fingerprint is cut into this many blocks more than the distance; two equal blocks name a shard.
SPARE = 2
AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half of their XXH64 hashes have it.

    A-Z count as lower case, words end at ASCII white space, a shorter text is one shingle, and a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, AT_ONCE):
        ones += np.unpackbits(hashes[i : i + AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, code) with the fingerprint's 64 bits as a signed long."""
    own = docs.select(doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column(1))
            whole = memoryview(data)
            codes = [fingerprint(bytes(whole[a:b]), shingle) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], names=[doc_id, "code"])

    return own.mapInArrow(run, f"`{doc_id}` {own.schema[0].dataType.simpleString()}, code long")


class BKTree:
    """Codes under their Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, code: int) -> None:
        if self.root is None:
            self.root = (code, {})
            return
        node = self.root
        while (child := node[1].get(d := (node[0] ^ code).bit_count())) is not None:
            node = child
        node[1][d] = (code, {})

    def near(self, code: int, radius: int) -> Iterator[int]:
        """Codes within the radius; only edges within the radius of the node's distance are followed."""
        todo = [self.root] if self.root else []
        while todo:
            own, children = todo.pop()
            d = (own ^ code).bit_count()
            if d <= radius:
                yield own
            todo.extend(children[k] for k in range(d - radius, d + radius + 1) if k in children)


def shard_links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all codes of a shard which reach each other in steps within the radius."""
    tree, leader = BKTree(), {}

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for code in codes:
        leader[code] = code
        for other in tree.near(code, radius):
            a, b = find(code), find(other)
            if a != b:
                leader[a] = b
                yield code, other
        tree.add(code)


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) among distinct ``codes`` (column code): they connect all codes that are
    connected by steps of at most ``distance`` bits, without listing every pair.

    Of distance + 2 equal blocks of the 64 bits, two codes so near share at least two. Every pair
    of blocks thus names shards of codes that agree there; each shard gets a BK-tree, which the
    codes of the same shard search.
    """
    count = distance + SPARE
    cuts = np.linspace(0, 64, count + 1).astype(int).tolist()
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in pair) for pair in combinations(zip(cuts, cuts[1:]), SPARE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("same")) for i, m in enumerate(signed)))
    members = codes.select("code", F.explode(shards).alias("s")).select("s.mask", "s.same", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def close() -> Iterator[pa.RecordBatch]:
            if len(held) > 1 and (links := list(shard_links(held, distance))):
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            mask, same = (np.asarray(c) for c in batch.columns[:2])
            values = np.asarray(batch.column(2)).view(np.uint64)
            new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(same) != 0)) + 1
            edges = [0, *new.tolist(), len(mask)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if (mask[a], same[a]) != key:
                    yield from close()
                    key, held = (mask[a], same[a]), []
                held.extend(values[a:b].tolist())
        yield from close()

    dealt = members.repartition("mask", "same").sortWithinPartitions("mask", "same", "code")
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; a component holds the documents that
    are linked, directly or over others, by fingerprints at most ``distance`` bits apart, and is
    named after its smallest id.

    Copies share a fingerprint, so groups of copies of any size are one code from then on. Null
    and empty texts have fingerprint 0 and are linked like others. Rows without an id take part
    but name no component unless all its rows lack one. Repeated rows get repeated results.
    """
    coded = materialize(with_fingerprints(docs, doc_id, text, shingle), "fingerprints")
    codes = coded.groupBy("code").agg(F.min(doc_id).alias("least"))
    groups = connected_components(near_links(codes, distance))
    named = codes.join(groups, codes["code"] == groups["node"], "left").select("code", "least", F.coalesce("component", "code").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(smallest, "component").select("code", "component_id")
    return coded.join(classes, "code").select(doc_id, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
