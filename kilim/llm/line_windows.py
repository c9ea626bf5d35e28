"""Remove lines that repeat elsewhere as part of a passage of three lines, and repeated shorter texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = 3


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; ``removed`` names a column to add
    with the number of lines taken out.

    Every three consecutive lines are hashed (128 bits), over all documents. A window that occurs
    more than once stays where it comes first (by document id, then line) and its later
    occurrences cover their lines; covered lines are removed, however the windows overlap. So every
    line that occurs anywhere is kept at its first place, at least.

    Lines are compared with outer white space removed, and windows of blank lines only don't count.
    A text of one or two lines is one window of its own, which only equal texts share. Null texts are
    left as they are. Rows equal in id
    and text are one document given twice: both get the same result. Rows without an id come first.

    Only hashes and line numbers are counted; the texts move once, to meet their covered lines.
    """
    trimmed = F.transform(_lines(text), lambda x: F.btrim(x, F.lit(" \t\r")))
    # a shorter text's window begins before its first line; the lines it lacks are null, which hashes pass over
    window = [F.get("_l", F.col("_at") + i) for i in range(LINES)]
    last = F.size("_l") - LINES
    found = (
        docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_of"), trimmed.alias("_l"))
        .select("_id", "_of", "_l", F.explode(F.sequence(F.least(F.lit(0), last), last)).alias("_at"))
        .where(F.concat_ws("", *window) != "")
        .select("_id", "_of", "_at", F.xxhash64(*window).alias("_a"), F.xxhash64(F.lit(1), *window).alias("_b"))
    )
    place = F.struct("_id", "_of", "_at")
    repeated = (
        found.groupBy("_a", "_b")
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(F.col("_first") < F.col("_last"))
        .select("_a", "_b", "_first")
    )
    covered = (
        found.join(repeated, ["_a", "_b"])
        .where(place > F.col("_first"))
        .groupBy("_id", "_of")
        .agg(F.collect_set("_at").alias("_starts"))
        .select("_id", "_of", F.flatten(F.transform("_starts", lambda s: F.sequence(F.greatest(F.lit(0), s), s + LINES - 1))).alias("_gone"))
        .select("_id", "_of", F.array_sort(F.array_distinct("_gone")).alias("_gone"))
    )
    # the kept stretches lie between neighbouring covered lines
    whole = F.col("_doc")[text]
    lines = _lines(whole)
    kept = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(-1)), "_gone"),
            F.concat("_gone", F.array(F.size(lines))),
            lambda a, b: F.slice(lines, a + 2, b - a - 1),
        )
    )
    left = F.when(F.col("_gone").isNull(), whole).otherwise(F.array_join(kept, "\n"))
    columns = [(left if c == text else F.col("_doc")[c]).alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias(removed))
    keyed = docs.select(F.struct("*").alias("_doc"), F.col(doc_id).alias("_key"), F.xxhash64(text).alias("_hash"))
    same = F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_of"))
    return keyed.join(covered, same, "left").select(*columns)
