"""Whole texts of an Arrow batch as byte arrays, for the vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column joined as bytes, and the n + 1 offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, ends


def text_slices(ends: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``max_bytes`` together; a longer text stands alone."""
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def sliced(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of each slice of a text column."""
    data, ends = utf8(column)
    for row, stop in text_slices(ends, max_bytes):
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
