"""Exact smallest covering subset per group.

For each group the operator picks 1..max_items rows whose weights sum to at least ``need``
with the least total; ties go to fewer rows, then to the lexicographically smallest ascending
list of ids. Weights with few decimals, such as quarter hours, are counted in their common unit:
tables of all sums that so many rows can reach grow with the number of rows, not with that of
subsets. Weights without a usable common unit go through a pruned search of the subsets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from heapq import nlargest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longest table of sums, in units: a bit for each.
TABLE_BITS = 1 << 22


def best_cover(weights: list[float], ids: list[int], need: float, max_items: int = 6) -> tuple[float, list[int]]:
    """(total, ascending ids) of the best cover, or (0.0, []) when no subset reaches ``need``.

    Nothing is needed for ``need`` of 0 or less; rows without a positive weight are never chosen.
    """
    rows = sorted((i, w) for i, w in zip(ids, weights) if w > 0)
    if need <= 0 or not rows:
        return 0.0, []
    exact = [Fraction(repr(w)) for _, w in rows]
    unit = math.lcm(*(w.denominator for w in exact))
    sizes = [int(w * unit) for w in exact]
    if sum(nlargest(max_items, sizes)) >= TABLE_BITS:
        return _search([w for _, w in rows], [i for i, _ in rows], need, max_items)
    total, chosen = _least_sum(sizes, math.ceil(Fraction(need) * unit), max_items)
    return total / unit, [rows[i][0] for i in chosen]


def _least_sum(sizes: list[int], least: int, max_items: int) -> tuple[int, list[int]]:
    """The smallest sum of at least ``least`` and the first rows, in order, that make it."""

    def add(sums: list[int], size: int) -> None:
        # bit s of sums[k]: k of the rows so far sum to s
        for k in range(len(sums) - 1, 0, -1):
            sums[k] |= sums[k - 1] << size

    sums = [1] + [0] * max_items
    for size in sizes:
        add(sums, size)
    reached = [(least + (high & -high).bit_length() - 1, k) for k in range(1, max_items + 1) if (high := sums[k] >> least)]
    if not reached:
        return 0, []
    total, count = min(reached)
    chosen, rest = [], total
    for left in range(count - 1, -1, -1):
        # the first row after which others can still make up the rest
        after, start, first = [1] + [0] * left, chosen[-1] + 1 if chosen else 0, -1
        for i in range(len(sizes) - 1, start - 1, -1):
            if rest >= sizes[i] and after[left] >> (rest - sizes[i]) & 1:
                first = i
            add(after, sizes[i])
        chosen.append(first)
        rest -= sizes[first]
    return total, chosen


def _search(weights: list[float], ids: list[int], need: float, max_items: int) -> tuple[float, list[int]]:
    """Depth first by descending weight, without branches that can't reach the need or beat the best."""
    order = sorted(range(len(ids)), key=lambda i: (-weights[i], ids[i]))
    w = [weights[i] for i in order]
    s = [ids[i] for i in order]
    n = len(w)
    prefix = [0.0]
    for x in w:
        prefix.append(prefix[-1] + x)
    best = None

    def walk(start: int, chosen: list[int], total: float) -> None:
        nonlocal best
        room = max_items - len(chosen)
        for j in range(start, n):
            reach = total + (prefix[min(n, j + room)] - prefix[j])
            if reach < need:
                return  # weights only fall from here on
            t = total + w[j]
            if best is not None and t > best[0]:
                continue
            picked = chosen + [s[j]]
            if t >= need:
                key = (t, len(picked), tuple(sorted(picked)))
                if best is None or key < best:
                    best = key
                continue
            if room > 1:
                walk(j + 1, picked, t)

    walk(0, [], 0.0)
    if best is None:
        return 0.0, []
    return best[0], list(best[2])


_COVER = T.StructType([
    T.StructField("chosen", T.ArrayType(T.LongType())),
    T.StructField("chosen_total", T.DoubleType()),
    T.StructField("covered", T.BooleanType()),
])


def _cover_udf(max_items: int):
    @F.pandas_udf(_COVER)
    def cover(ids: pd.Series, weights: pd.Series, need: pd.Series) -> pd.DataFrame:
        out = [best_cover([float(w) for w in ws], [int(i) for i in ix], float(nd), max_items)
               for ix, ws, nd in zip(ids, weights, need)]
        return pd.DataFrame({
            "chosen": [c for _, c in out],
            "chosen_total": [float(t) for t, _ in out],
            "covered": [bool(c) for _, c in out],
        })

    return cover


def min_cover(df: DataFrame, keys: list[str], id_col: str, weight_col: str, need_col: str,
              max_items: int = 6) -> DataFrame:
    """One row per group: keys, need, chosen (array<bigint>), chosen_total (double), covered.

    ``df`` holds the candidate rows of each group and the group's need on every row. Each group
    is first gathered into two arrays by a Spark aggregation (no shuffle when ``df`` is already
    partitioned by ``keys``); the search then runs as a vectorised pandas UDF over Arrow batches
    of groups, so there is no per-group Python overhead.
    """
    groups = df.groupBy(*keys).agg(
        F.first(need_col).alias("need"),
        F.collect_list(id_col).alias("__ids"),
        F.collect_list(weight_col).alias("__w"),
    )
    c = _cover_udf(max_items)(F.col("__ids"), F.col("__w"), F.col("need"))
    return groups.select(*keys, "need", c.alias("__c")).select(
        *keys, "need", "__c.chosen", "__c.chosen_total", "__c.covered"
    )
