"""Exact and approximate quantiles and the value tiers built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilim.session import materialize


def weighted_quantiles(df: DataFrame, value: str, weight: str | None, probs: list[float],
                       partitions: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` where each row counts ``weight`` times.

    The quantile at p is the element at 0-based position (N-1)p of the sorted multiset, with
    linear interpolation between neighbours. Returns one row with columns q0, q1, ...

    Distributed: the distinct values are range-partitioned and ranked within partitions; a
    partition-level offset table (one row per partition) turns local ranks into global ranks.
    No task ever holds more than one range partition of the distinct values.
    """
    spark = df.sparkSession
    w = F.col(weight) if weight else F.lit(1)
    vw = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum(w).cast("bigint").alias("__w"))
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored, so that both uses below see the same ranges: their bounds are sampled anew each time
    ranged = materialize(vw.repartitionByRange(nparts, value).withColumn("__pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "__cum",
        F.sum("__w").over(Window.partitionBy("__pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_part = local.groupBy("__pid").agg(F.sum("__w").alias("__pw"))
    offsets = per_part.withColumn(
        "__off", F.coalesce(F.sum("__pw").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("__N", F.sum("__pw").over(Window.partitionBy(F.lit(1))))
    ranked = local.join(F.broadcast(offsets.select("__pid", "__off", "__N")), "__pid").select(
        F.col(value).cast("double").alias("__v"),
        (F.col("__off") + F.col("__cum") - F.col("__w")).alias("__first"),  # first global rank
        (F.col("__off") + F.col("__cum")).alias("__end"),  # one past the last global rank
        "__N",
    )
    wanted = []
    for k, p in enumerate(probs):
        pos = (F.col("__N") - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("__N") - 1)
        for which, r in (("lo", lo), ("hi", hi)):
            wanted.append(F.struct(F.lit(k).alias("k"), F.lit(which).alias("which"), r.alias("rank"),
                                   (pos - lo).alias("frac")))
    hits = ranked.select("__v", "__first", "__end", F.explode(F.array(*wanted)).alias("t")).where(
        (F.col("__first") <= F.col("t.rank")) & (F.col("t.rank") < F.col("__end"))
    )
    pieces = hits.groupBy("t.k").agg(
        F.max(F.when(F.col("t.which") == "lo", F.col("__v"))).alias("lo"),
        F.max(F.when(F.col("t.which") == "hi", F.col("__v"))).alias("hi"),
        F.first("t.frac").alias("frac"),
    )
    q = pieces.select("k", (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("q"))
    return q.agg(*[F.max(F.when(F.col("k") == k, F.col("q"))).alias(f"q{k}") for k in range(len(probs))])


def approx_quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) from mergeable sketches; one row q0, q1, ..."""
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    return df.agg(arr.alias("__q")).select(*[F.col("__q")[k].alias(f"q{k}") for k in range(len(probs))])


def assign_tiers(df: DataFrame, value: str, edges: DataFrame, labels=("Low", "Mid", "High"),
                 out: str = "tier") -> DataFrame:
    """Label rows by right-closed bins: value <= q0 -> labels[0], <= q1 -> labels[1], ... else last.

    ``edges`` is a one-row frame (q0, q1, ...) and is broadcast.
    """
    n_edges = len(labels) - 1
    joined = df.crossJoin(F.broadcast(edges))
    expr = None
    for k in range(n_edges):
        cond = F.col(value) <= F.col(f"q{k}")
        expr = F.when(cond, F.lit(labels[k])) if expr is None else expr.when(cond, F.lit(labels[k]))
    expr = expr.when(F.col(value).isNotNull(), F.lit(labels[-1]))
    return joined.withColumn(out, expr).drop(*[f"q{k}" for k in range(n_edges)])
