"""Finding groups of repeated rows without shuffling whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_groups(df: DataFrame, cols: list[str], id_col: str, min_copies: int = 2) -> DataFrame:
    """Groups of rows equal in ``cols`` (nulls equal), with their ids.

    A 64-bit hash of the compared columns first finds candidate groups while shuffling only
    (hash, id); the exact comparison then runs on the few candidate rows. Output: ``cols`` plus
    n_copies and ids (ascending array of ``id_col``).
    """
    h = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    hashed = df.withColumn("__h", h)
    candidates = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") >= min_copies)
    rows = hashed.join(candidates.select("__h"), "__h", "left_semi")
    return (
        rows.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.sort_array(F.collect_list(id_col)).alias("ids"))
        .where(F.col("n_copies") >= min_copies)
    )


def key_multiplicity(df: DataFrame, key: str, min_copies: int = 2) -> DataFrame:
    """Rows whose ``key`` occurs at least ``min_copies`` times (counted on the key alone first)."""
    dup_keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") >= min_copies)
    return df.join(dup_keys.select(key), key, "left_semi")
