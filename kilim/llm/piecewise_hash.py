"""Context-triggered piecewise hashing: fingerprints of whole texts that stay alike after edits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kilim.llm.arrow_text import utf8

WINDOW = 7
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
LONGEST = 64
WEIGHTS = [pow(0x01000193, i, 1 << 32) for i in range(1, WINDOW + 1)]


def rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last seven bytes at every byte."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32)])
    out = np.zeros(len(data), np.uint32)
    for i, weight in enumerate(WEIGHTS):
        out += padded[i : i + len(data)] * np.uint32(weight)
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    return out


def fingerprint(data: np.ndarray) -> str:
    """``size:pieces:pieces of double size``, with a letter for every piece.

    A piece ends where the hash of the last bytes has ``size`` zero bits, which depends on nearby
    text alone; its letter comes from all its bytes. The least size that gives at most 64 pieces is
    taken, so pieces always cover the whole text.
    """
    n = len(data)
    if n == 0:
        return "0::"
    hashes = rolling(data)
    total = np.cumsum(hashes, dtype=np.uint64)
    size = max(0, (n // LONGEST).bit_length() - 2)
    ends = np.flatnonzero(hashes & np.uint32((1 << size) - 1) == 0)
    while len(ends) >= LONGEST:
        size += 1
        ends = ends[hashes[ends] & np.uint32((1 << size) - 1) == 0]

    def letters(ends: np.ndarray) -> str:
        at = ends if len(ends) and ends[-1] == n - 1 else np.append(ends, n - 1)
        pieces = np.diff(total[at], prepend=np.uint64(0))
        return LETTERS[(pieces * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()

    return f"{size}:{letters(ends)}:{letters(ends[hashes[ends] & np.uint32((2 << size) - 1) == 0])}"


def common(a: str, b: str) -> int:
    """Length of the longest common subsequence, with a bit for every letter of ``a``."""
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        met = free & places.get(x, 0)
        free = (free + met | free - met) & full
    return len(a) - free.bit_count()


def likeness(a: str, b: str) -> float:
    """1 less the edit distance (letters put in or taken out) as a share of both lengths.

    Only pieces of equal size are compared. Fingerprints without a common run of seven letters, or
    of the shorter one's length, have likeness 0, which keeps chance matches out.
    """
    if a == b:
        return 1.0
    (m, *own), (n, *other) = a.split(":"), b.split(":")
    best = 0.0
    for i in (0, 1):
        for j in (0, 1):
            x, y = own[i], other[j]
            if int(m) + i != int(n) + j or not x or not y:
                continue
            run = min(WINDOW, len(x), len(y))
            if {x[k : k + run] for k in range(len(x) - run + 1)} & {y[k : k + run] for k in range(len(y) - run + 1)}:
                best = max(best, 2 * common(x, y) / (len(x) + len(y)))
    return best


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of ``text``; null is taken as empty. No rows are moved."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column(at))
            made = [fingerprint(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], names=[*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(run, f"{schema}, `{name}` string")


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints."""
    return pd.Series(map(likeness, a, b), dtype="float64")
