"""Collapse cumulative snapshots of logged conversations, then render the longest ones as chats.

A chat service that logs the whole conversation after every turn leaves each conversation many
times, every copy a beginning of the next. Only conversations that no other one continues are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one stretch; the stretches of a conversation are summed and rendered apart.
STRETCH = 64


def _digest(*columns: Column) -> list[Column]:
    return [F.xxhash64(*columns), F.xxhash64(F.lit("2"), *columns)]


def _xor(window=None) -> list[Column]:
    made = [F.coalesce(c.over(window) if window is not None else c, F.lit(0)) for c in (F.bit_xor("a"), F.bit_xor("b"))]
    return made


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, n_rows, n_copies) per conversation that isn't the beginning of another.

    ``turns`` has conv_id, turn, role and text. A running hash over a conversation's turns stands
    for each of its beginnings: every turn adds a hash of its number, role and text. Whole
    conversations are grouped by their last hash (the smallest id stays, ``n_copies`` counts them)
    and those found among the hashes of others' shorter beginnings leave by an anti-join.

    Rows that repeat a turn exactly count once; different rows of one turn number belong to it
    together. Turns without a number come last. A missing role or text differs from an empty one.
    Rows without a conv_id form one conversation.
    """
    a, b = _digest("turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    rows = turns.select("conv_id", number.alias("turn"), a.alias("a"), b.alias("b"))
    # rows of one turn are one step of the conversation
    steps = rows.distinct().groupBy("conv_id", "turn").agg(*(c.alias(n) for c, n in zip(_xor(), "ab")), F.count("*").alias("n"))
    steps = steps.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    sums = steps.groupBy("conv_id", "stretch").agg(*(c.alias(n) for c, n in zip(_xor(), "ab")), F.sum("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    before = [c.alias(n) for c, n in zip(_xor(earlier), ("a0", "b0"))]
    bases = sums.select("conv_id", "stretch", *before, (F.lead("stretch").over(later.orderBy("stretch")).isNull()).alias("ends"))
    whole = (
        sums.groupBy("conv_id")
        .agg(*(c.alias(n) for c, n in zip(_xor(), "ab")), F.sum("n").alias("n"))
        .groupBy("a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.max("n").alias("n_rows"), F.count("*").alias("n_copies"))
    )
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn")
    begun = (
        steps.withColumns(dict(zip("ab", _xor(inside))) | {"closes": F.lead("turn").over(inside).isNull()})
        .alias("s")
        .join(bases.alias("t"), F.col("s.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("s.stretch") == F.col("t.stretch")))
        .where(~(F.col("ends") & F.col("closes")))
        .select(F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"))
        .distinct()
    )
    return whole.join(begun, ["a", "b"], "left_anti").select("conv_id", "n_rows", "n_copies")


def render_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>", turns_per_part: int | None = None) -> DataFrame:
    """Chat text of every maximal conversation: (conv_id, n_turns, n_copies, text).

    Each turn becomes ``start`` role, a line feed, the text, ``end`` and a line feed. The markers
    are taken out of texts and roles, so that no text can pose as a turn. Missing roles become "unknown".

    A conversation is one row, whose text has to fit into a task's memory. For logs with endless
    conversations, ``turns_per_part`` gives one row per conversation and that many turn numbers instead,
    with its place in a further column ``part``.
    """
    kept = maximal_conversations(turns)

    def plain(name: str, other: str) -> Column:
        return F.replace(F.replace(F.coalesce(name, F.lit(other)), F.lit(start), F.lit("")), F.lit(end), F.lit(""))

    line = F.concat(F.lit(start), plain("role", "unknown"), F.lit("\n"), plain("text", ""), F.lit(end + "\n"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    rows = turns.select("conv_id", number.alias("turn"), line.alias("line")).alias("t")
    parts = (
        rows.join(kept.alias("k"), F.col("t.conv_id").eqNullSafe(F.col("k.conv_id")))
        .select("t.conv_id", "turn", "line", "n_copies")
        .distinct()
        .groupBy("conv_id", F.expr(f"turn div {turns_per_part or STRETCH}").alias("part"), "n_copies")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "line"))).alias("lines"))
        .select("conv_id", "part", F.size("lines").cast("long").alias("n_turns"), "n_copies", F.array_join("lines.line", "").alias("text"))
    )
    if turns_per_part:
        return parts
    in_order = F.array_sort(F.collect_list(F.struct("part", "text")))
    return parts.groupBy("conv_id", "n_copies").agg(F.sum("n_turns").alias("n_turns"), F.array_join(in_order["text"], "").alias("text")).select(
        "conv_id", "n_turns", "n_copies", "text")
