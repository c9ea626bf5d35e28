"""Byte-level BPE: texts to token ids and back, by a tokenizer's rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kilim.llm.arrow_text import sliced

#: Splits a text before its parts are merged, each alone.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of at most so many characters are remembered, and so many of them in each worker.
SHORT, REMEMBERED = 40, 360_000
_encoders: dict[str, Callable[[str], bytes]] = {}
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one part: the adjacent pair of lowest rank, leftmost first, becomes one token
    until no pair is in ``ranks``.

    Tokens are known by their first byte. A segment tree over the bytes holds, for each token, the
    rank of the pair it starts, and above them the leftmost least; a merge changes three leaves.
    """
    if part in ranks:
        return [ranks[part]]
    n = len(part)
    width = 1 << (n - 1).bit_length()
    find = ranks.get
    # rank and place in one number, so that the least is the leftmost of the lowest rank
    tree = [NEVER] * (2 * width)
    for i in range(n - 1):
        if (rank := find(part[i : i + 2])) is not None:
            tree[width + i] = rank * width + i
    for i in range(width - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while (least := tree[1]) != NEVER:
        first = least % width
        gone = after[first]
        second = after[first] = after[gone]
        before[second] = first
        changed = [(gone, NEVER), (first, NEVER)]
        if second < n and (rank := find(part[first : after[second]])) is not None:
            changed[1] = (first, rank * width + first)
        if (last := before[first]) >= 0:
            rank = find(part[last:second])
            changed.append((last, NEVER if rank is None else rank * width + last))
        for i, value in changed:
            i += width
            if tree[i] == value:
                continue
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[part[i : after[i]]])
        i = after[i]
    return ids


def part_encoder(vocabulary: str, ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """Token ids of a part, as the bytes of 32-bit integers, which take less memory than a list. A Python
    worker keeps what it remembers for its later tasks, as long as they use the same vocabulary."""

    def made(part: str) -> bytes:
        return array("i", merge(part.encode(), ranks)).tobytes()

    if vocabulary not in _encoders:
        _encoders.clear()
        remembered = lru_cache(REMEMBERED)(made)
        _encoders[vocabulary] = lambda part: remembered(part) if len(part) <= SHORT else made(part)
    return _encoders[vocabulary]


def encode(docs: DataFrame, rank_file: str | None = None, doc_id: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) with the token ids of every whole text; null and empty texts have none.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    Strings of special tokens are ordinary text. No rows are moved; repeated rows, and rows
    without an id, are encoded one by one.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = docs.select(doc_id, text)
    ranks = read_ranks(path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    vocabulary = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, split = part_encoder(vocabulary, shared.value), regex.compile(pattern)
        for batch in batches:
            for row, stop, data, ends in sliced(batch.column(1)):
                whole = data.tobytes()
                made = [
                    np.frombuffer(b"".join(map(ids_of, split.findall(whole[a:b].decode()))), np.int32)
                    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())
                ]
                at = np.cumsum([0, *map(len, made)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(made)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), ids], names=[doc_id, "ids"])

    return own.mapInArrow(run, f"`{doc_id}` {own.schema[0].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str | None = None, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, ids, content): the bytes that ``ids`` stand for. Null ids give no bytes."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = encoded.select(doc_id, "ids")
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(path).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            ids = batch.column(1)
            texts = [b"".join(map(token, np.asarray(ids[i].values).tolist())) if ids[i].is_valid else b"" for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.binary())], names=[doc_id, "ids", "content"])

    return own.mapInArrow(run, f"`{doc_id}` {own.schema[0].dataType.simpleString()}, ids array<int>, content binary")
