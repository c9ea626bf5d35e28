"""Near-duplicate text pairs by edit distance, exact and without comparing all pairs.

Two texts are similar when 100 * (1 - d / L) >= min_score, with d the Levenshtein distance and L
the longer length. That is d <= tau(L) = floor(L * (100 - min_score) / 100).

Candidate pairs come from a partition (pigeonhole) filter after Li, Deng, Wang and Feng,
"PASS-JOIN: A Partition-based Method for Similarity Joins" (VLDB 2011): cut the longer text into
more segments than there may be edits, and some of them occur unedited in the shorter text, shifted
by at most tau positions. With tau + 2 segments at least two survive. Both together are the join key,
since one alone, such as the size in a carpet's name, is shared by very many names. Texts that may have
more than ``PAIRED_EDITS`` edits have too many pairs of segments and are joined on one of tau + 1.
Every true pair is found, and only candidates are verified with the built-in bounded ``levenshtein``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIRED_EDITS = 4


@F.pandas_udf(T.StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """Unicode NFKC, lower case, each white-space run made one space, trimmed."""
    def one(x):
        if x is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", x).lower().split())

    return s.map(one)


def _tau(length, min_score: int):
    return F.floor(length * F.lit(100 - min_score) / F.lit(100)).cast("int")


def _segment(i: str, k: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of ``k`` in a text of length L; longer ones come last."""
    size = F.floor(F.col("L") / k).cast("int")
    n_short = k - F.pmod(F.col("L"), k)
    return F.col(i) * size + F.greatest(F.lit(0), F.col(i) - n_short), size + F.when(F.col(i) >= n_short, 1).otherwise(0)


def _cut(start: Column, length: Column) -> Column:
    return F.substring(F.col("t"), start + 1, length)


def _surviving_pairs(most: int) -> list[tuple[int, ...]]:
    """(tau, delta, i, j, at_i, at_j): where the first two unedited segments i < j can lie in a text
    that is ``delta`` shorter, as shifts from their own places.

    Each segment before i, and each between i and j, took an edit, and a change of shift takes an
    edit for every position; together they may not exceed tau.
    """
    return [
        (tau, delta, i, j, at_i, at_j)
        for tau in range(most + 1)
        for delta in range(tau + 1)
        for i in range(tau + 1)
        for j in range(i + 1, tau + 2)
        for at_i in range(-tau, tau + 1)
        for at_j in range(-tau, tau + 1)
        if max(i, abs(at_i)) + max(j - i - 1, abs(at_j - at_i)) + abs(delta + at_j) <= tau
    ]


def _two_segments(long: DataFrame, short: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join keys of texts with up to ``PAIRED_EDITS`` edits: the longer text's, and the shorter's."""
    k = F.col("tau") + 2
    (start_i, len_i), (start_j, len_j) = _segment("i", k), _segment("j", k)
    few = F.col("tau") <= PAIRED_EDITS
    index = long.where(few).withColumn("i", F.explode(F.sequence(F.lit(0), "tau")))
    index = index.withColumn("j", F.explode(F.sequence(F.col("i") + 1, F.col("tau") + 1)))
    index = index.select("t", "L", "i", "j", _cut(start_i, len_i).alias("s"), _cut(start_j, len_j).alias("u"))

    # a fixed table of under a thousand rows, whatever the texts
    names = ["tau", "delta", "i", "j", "at_i", "at_j"]
    shifts = pa.table([pa.array(c, pa.int32()) for c in zip(*_surviving_pairs(PAIRED_EDITS))], names)
    shifts = F.broadcast(short.sparkSession.createDataFrame(shifts))
    probe = short.where(few).withColumn("delta", F.col("L") - F.col("len")).join(shifts, ["tau", "delta"])
    probe = probe.withColumns({"p": start_i + F.col("at_i"), "q": start_j + F.col("at_j"), "n": len_i, "m": len_j})
    probe = probe.where("p >= 0 and q >= p + n and q + m <= len")
    return index, probe.select("t", "L", "i", "j", _cut(F.col("p"), F.col("n")).alias("s"), _cut(F.col("q"), F.col("m")).alias("u"))


def _one_segment(long: DataFrame, short: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join keys of texts with more edits; the second segment is missing, j is -1."""
    many = F.col("tau") > PAIRED_EDITS
    start, length = _segment("i", F.col("tau") + 1)
    none = [F.lit(-1).alias("j"), F.lit("").alias("u")]
    index = long.where(many).withColumn("i", F.explode(F.sequence(F.lit(0), "tau")))
    index = index.select("t", "L", "i", _cut(start, length).alias("s"), *none)

    # Segment i can only be matched from a start that stays within i edits of its own start counted
    # from the left and within tau - i edits counted from the right (same paper, section 4).
    probe = short.where(many).withColumn("i", F.explode(F.sequence(F.lit(0), "tau")))
    probe = probe.withColumns({"start": start, "n": length, "rest": F.col("tau") - F.col("i")})
    probe = probe.withColumn("right", F.col("start") + F.col("len") - F.col("L"))
    probe = probe.withColumns({
        "lo": F.greatest(F.lit(0), F.col("start") - F.col("i"), F.col("right") - F.col("rest")),
        "hi": F.least(F.col("len") - F.col("n"), F.col("start") + F.col("i"), F.col("right") + F.col("rest")),
    }).where("lo <= hi").withColumn("p", F.explode(F.sequence("lo", "hi")))
    return index, probe.select("t", "L", "i", _cut(F.col("p"), F.col("n")).alias("s"), *none)


def candidate_pairs(texts: DataFrame, min_score: int = 90) -> DataFrame:
    """Distinct pairs t_a < t_b of different texts that may score ``min_score``; every pair that does is among them.

    ``texts`` has distinct texts t and their lengths len.
    """
    long = texts.withColumn("L", F.col("len")).withColumn("tau", _tau(F.col("L"), min_score))
    # every length, from its own on, of a text that can still match
    reach = F.floor(F.col("len") * (100 - min_score) / min_score).cast("int") + 1
    short = texts.withColumn("L", F.explode(F.sequence(F.col("len"), F.col("len") + reach)))
    short = short.withColumn("tau", _tau(F.col("L"), min_score)).where("L - tau <= len")
    (index, probe), (index_1, probe_1) = _two_segments(long, short), _one_segment(long, short)
    index, probe = index.unionByName(index_1), probe.unionByName(probe_1).withColumnRenamed("t", "other")
    found = index.join(probe, ["L", "i", "j", "s", "u"]).where("t != other")
    return found.select(F.least("t", "other").alias("t_a"), F.greatest("t", "other").alias("t_b")).distinct()


def similar_pairs(df: DataFrame, id_col: str, text_col: str, min_score: int = 90) -> DataFrame:
    """Pairs of different ids whose texts score at least ``min_score``.

    ``df`` holds one text per id. Returns id_a < id_b with text_a, text_b, distance (int) and
    score (rounded half-even to 2 places). Equal texts are searched once and joined to their ids last.
    """
    base = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).where(F.col("t").isNotNull())
    texts = base.groupBy("t").agg(F.count("*").alias("n")).withColumn("len", F.char_length("t"))
    equal = texts.where("n > 1").select(F.col("t").alias("t_a"), F.col("t").alias("t_b"))
    pairs = candidate_pairs(texts.drop("n"), min_score).unionByName(equal)
    pairs = pairs.withColumn("L", F.greatest(F.char_length("t_a"), F.char_length("t_b"))).withColumn("tau", _tau(F.col("L"), min_score))
    pairs = pairs.withColumn("distance", F.expr("levenshtein(t_a, t_b, tau)")).where("distance >= 0")
    for side in ("a", "b"):
        pairs = pairs.join(base.select(F.col("id").alias(f"id_{side}"), F.col("t").alias(f"t_{side}")), f"t_{side}")
    swap = F.col("id_a") > F.col("id_b")
    score = F.when(F.col("L") == 0, F.lit(100.0)).otherwise(
        F.bround(F.lit(100.0) * (F.lit(1.0) - F.col("distance") / F.col("L")), 2)
    )
    return pairs.where("t_a != t_b or id_a < id_b").select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"),
        F.when(swap, F.col("t_b")).otherwise(F.col("t_a")).alias("text_a"),
        F.when(swap, F.col("t_a")).otherwise(F.col("t_b")).alias("text_b"),
        F.col("distance").cast("int"), score.alias("score"),
    )
