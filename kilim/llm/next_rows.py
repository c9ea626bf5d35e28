"""Rows beside the row that follows them in the order of a key, without sorting in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = -(2**63)


def _order(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(LEAST))


def cut_points(df: DataFrame, key: str) -> list[int]:
    """Values of an integer key that cut its order into a stretch for each shuffle partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(1, parts)] or [0.5]
    k = _order(key)
    least, cuts = df.agg(F.min(k), F.percentile_approx(k, F.array(*map(F.lit, steps)), 10 * parts)).first()
    return sorted({least, *(cuts or [])} - {None})


def with_next(df: DataFrame, key: str, columns: list[str], cuts: list[int]) -> DataFrame:
    """``df`` with columns next_<name> holding the values of the next row by an integer ``key``;
    after the last row comes the first. Null keys come first, equal keys in the order of a hash.

    ``cuts`` are the cut points of the same keys. A stretch between them is sorted in one task,
    which also gets the row that begins the next stretch, so each row meets its successor there.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = df.columns
    cuts = np.array(cuts, np.int64)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(len(names)))
            part = np.searchsorted(cuts, keys, side="right") - 1
            head = np.flatnonzero(cuts[part] == keys)  # also follow the stretch before
            rows = np.concatenate([np.arange(len(keys)), head])
            part = np.concatenate([part, (part[head] - 1) % len(cuts)]).astype(np.int32)
            follows = np.arange(len(rows)) >= len(keys)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part), pa.array(follows)], names=[*taken.schema.names, "_part", "_follows"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            own = pc.invert(rows.column("_follows").slice(0, len(rows) - 1))
            this, after = rows.slice(0, len(rows) - 1).filter(own), rows.slice(1).filter(own)
            out = pa.Table.from_arrays([*(this.column(i) for i in range(len(names))), *(after.column(names.index(c)) for c in columns)], names=[*names, *(f"next_{c}" for c in columns)])
            yield from out.to_batches()
            held = batch.slice(len(batch) - 1)

    tie = F.xxhash64(*names)
    dealt = df.select("*", _order(key).alias("_key"), tie.alias("_tie")).mapInArrow(deal, ", ".join([*fields, "_key long", "_tie long", "_part int", "_follows boolean"]))
    sorted_rows = dealt.repartition(parts, "_part").sortWithinPartitions("_part", "_follows", "_key", "_tie")
    after = [f"`next_{c}` {df.schema[c].dataType.simpleString()}" for c in columns]
    return sorted_rows.mapInArrow(pair, ", ".join([*fields, *after]))
