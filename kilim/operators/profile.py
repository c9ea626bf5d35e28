"""Column profiles: type, non-null, null and distinct counts of every column in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _exact_counts(df: DataFrame) -> DataFrame:
    """One row with the number of rows, __n, and per column those not null, __nn, and distinct values, __nd.

    Every value is grouped on its own, next to its column's position, so a group takes little
    memory however many columns the table has. Each type has a field, which keeps its own equality.
    """
    fields = df.schema.fields
    types = {t: f"v{i}" for i, t in enumerate(dict.fromkeys(f.dataType.simpleString() for f in fields))}

    def value(i, f):
        own = F.col(f"`{f.name}`")
        return F.struct(F.lit(i).alias("at"), *((own if t == f.dataType.simpleString() else F.lit(None).cast(t)).alias(v) for t, v in types.items()))

    values = df.select(F.inline(F.array(*(value(i, f) for i, f in enumerate(fields)))))
    groups = values.groupBy("at", *types.values()).agg(F.count(F.lit(1)).alias("n"))
    known = reduce(lambda a, b: a | b, (F.col(v).isNotNull() for v in types.values()))
    columns = groups.groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.when(known, F.col("n"))).alias("nn"), F.count_if(known).alias("nd"))
    found = columns.agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("n", "nn", "nd")))).alias("found"))

    def count(i, what):
        return F.coalesce(F.col("found")[i][what], F.lit(0))

    return found.select(count(0, "n").alias("__n"), *(count(i, w).alias(f"__{w}{i}") for i in range(len(fields)) for w in ("nn", "nd")))


def profile_table(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """One row per column: column_name, position, data_type, non_null, nulls, n_distinct.

    All counts come from a single pass over the table. With ``approx`` the distinct count
    is a HyperLogLog++ estimate (``rsd`` = relative standard deviation) named n_distinct_approx,
    which keeps memory per column constant on very large tables.
    """
    if approx:
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs += [F.count(c).alias(f"__nn{i}"), F.approx_count_distinct(c, rsd).alias(f"__nd{i}")]
        totals = df.agg(*aggs)
    else:
        totals = _exact_counts(df)
    dist_name = "n_distinct_approx" if approx else "n_distinct"
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").cast("bigint").alias("non_null"),
            (F.col("__n") - F.col(f"__nn{i}")).cast("bigint").alias("nulls"),
            F.col(f"__nd{i}").cast("bigint").alias(dist_name),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
