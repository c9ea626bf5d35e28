"""Correlation matrices from one pass of sums per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ["n", "a", "b", "aa", "bb", "ab"]
_SCHEMA = "i int, j int, n double, a double, b double, aa double, bb double, ab double, a_min double, a_max double, b_min double, b_max double"


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population Pearson correlation of every ordered pair over rows where both are present.

    Returns (var_a, var_b, corr, n_pairs). NULL when a variable is constant over the pair's rows or
    fewer than two rows remain. Each task multiplies its rows into one matrix of sums and products,
    with as many entries as there are pairs; only these are shuffled. Values are taken relative to
    the column's mean, so that large ones keep their digits.
    """
    df = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    means = df.agg(*[F.avg(c).alias(c) for c in df.columns]).first()
    centre = np.array([0.0 if m is None else m for m in means])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centre)
        total, low, high = np.zeros((6, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.where(there, x - centre, 0.0)
            m = there.astype(float)
            mine, squares = x.T @ m, (x * x).T @ m
            total += np.stack([m.T @ m, mine, mine.T, squares, squares.T, x.T @ x])
            for i in range(k):  # range of variable i over the rows that have j
                both = there & there[:, i : i + 1]
                low[i] = np.minimum(low[i], np.where(both, x[:, i : i + 1], np.inf).min(axis=0, initial=np.inf))
                high[i] = np.maximum(high[i], np.where(both, x[:, i : i + 1], -np.inf).max(axis=0, initial=-np.inf))
        i, j = np.indices((k, k), dtype=np.int32)
        columns = [i, j, *total, low, high, low.T, high.T]
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in columns], names=["i", "j", *_SUMS, "a_min", "a_max", "b_min", "b_max"])

    s = df.mapInArrow(sums, _SCHEMA).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        *[f(c).alias(c) for f, c in ((F.min, "a_min"), (F.max, "a_max"), (F.min, "b_min"), (F.max, "b_max"))],
    )
    spread = F.sqrt((F.col("aa") - F.col("a") * F.col("a") / F.col("n")) * (F.col("bb") - F.col("b") * F.col("b") / F.col("n")))
    r = F.try_divide(F.col("ab") - F.col("a") * F.col("b") / F.col("n"), spread)
    names = F.array(*[F.lit(c) for c in cols])
    return s.select(
        F.get(names, F.col("i")).alias("var_a"), F.get(names, F.col("j")).alias("var_b"),
        F.when((F.col("n") >= 2) & (F.col("a_min") < F.col("a_max")) & (F.col("b_min") < F.col("b_max")),
               F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))).alias("corr"),
        F.col("n").cast("bigint").alias("n_pairs"),
    )
