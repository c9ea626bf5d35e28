"""Batch merges into persistent tables: the current item master and monthly item sales.

Both merges are idempotent (a unit applied twice changes nothing) and resumable (after a stop,
the next run starts with the first unit not yet committed).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.plans.catalogue import VALUE_COLUMNS, clean_catalogue
from kilim.plans.ledger import clean_lines, monthly_item_sales
from kilim.session import work_path
from kilim.sources.tables import read_table
from kilim.streaming.commit_log import commit, committed

MASTER_VALUES = VALUE_COLUMNS + ["updated_at"]


# ---------------------------------------------------------------- item master
def _state_path(root: str, unit: str) -> str:
    return os.path.join(root, "versions", f"v={unit}")


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    done = committed(spark, root)
    return spark.read.parquet(_state_path(root, done[-1][0])) if done else None


def merge_export(spark: SparkSession, root: str, export: DataFrame, export_date: str) -> bool:
    """Merge one cleaned export into the item master under ``root``.

    Present keys are inserted or updated and undeleted; missing keys are soft-deleted. Exports
    must come in date order; an export at or before the last merged date is skipped, so merging
    twice changes nothing. Returns True when the export was applied.
    """
    done = committed(spark, root)
    if done and done[-1][0] >= export_date:
        return False
    d = F.lit(export_date).cast("date")
    e = export.select("item_key", *[F.col(c).alias(f"e_{c}") for c in MASTER_VALUES]).withColumn("e_present", F.lit(True))
    prev = current_state(spark, root)
    if prev is None:
        prev = spark.createDataFrame([], "item_key string").select(
            "item_key", *[F.lit(None).cast(export.schema[c].dataType).alias(c) for c in MASTER_VALUES],
            F.lit(None).cast("date").alias("first_seen"), F.lit(None).cast("date").alias("last_seen"),
            F.lit(None).cast("bigint").alias("n_exports"), F.lit(None).cast("boolean").alias("is_deleted"),
            F.lit(None).cast("date").alias("deleted_on"),
        )
    j = prev.join(e, "item_key", "full_outer")
    here = F.coalesce(F.col("e_present"), F.lit(False))
    new = j.select(
        "item_key",
        *[F.when(here, F.col(f"e_{c}")).otherwise(F.col(c)).alias(c) for c in MASTER_VALUES],
        F.coalesce("first_seen", d).alias("first_seen"),
        F.when(here, d).otherwise(F.col("last_seen")).alias("last_seen"),
        (F.coalesce("n_exports", F.lit(0)) + F.when(here, 1).otherwise(0)).cast("bigint").alias("n_exports"),
        (~here).alias("is_deleted"),
        F.when(here, F.lit(None).cast("date")).when(F.col("is_deleted"), F.col("deleted_on")).otherwise(d).alias("deleted_on"),
    )
    new.write.mode("overwrite").parquet(_state_path(root, export_date))
    commit(spark, root, export_date, len(done) + 1)
    return True


def merge_all_exports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean and merge every export in export_date order, resuming after the last merged one."""
    dates = [str(r.export_date) for r in raw.select("export_date").distinct().orderBy("export_date").collect()]
    for d in dates:  # one row per export file: bounded by the number of exports
        merge_export(spark, root, clean_catalogue(raw.where(F.col("export_date") == F.lit(d).cast("date"))), d)
    return current_state(spark, root)


def catalogue_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current item master after merging every catalogue export in date order."""
    root = work_path(spark, "catalogue_current", unique=True)
    return merge_all_exports(spark, read_table(spark, base_dir, "catalogue_exports"), root)


# ---------------------------------------------------------------- monthly item sales
#: Stored sums of one level that are added up into one of the next.
FAN_IN = 8


def _sums_path(root: str, level: int, number: int) -> str:
    return os.path.join(root, "monthly_sums", f"level-{level}", f"sums-{number}")


def _live_sums(n: int) -> list[tuple[int, int]]:
    """(level, number) of the stored sums that together hold the first ``n`` batches, each once.

    A stored sum of level k holds ``FAN_IN`` ** k consecutive batches; the largest that fit come first.
    """
    live, done, level = [], 0, 0
    while FAN_IN ** (level + 1) <= n:
        level += 1
    for k in range(level, -1, -1):
        while done + FAN_IN**k <= n:
            live.append((k, done // FAN_IN**k))
            done += FAN_IN**k
    return live


def _add_up(spark: SparkSession, paths: list[str]) -> DataFrame:
    sums = spark.read.parquet(*paths)
    return sums.groupBy("item", "month").agg(*[F.sum(c).alias(c) for c in ("net_quantity", "returned_quantity", "n_lines", "revenue")])


def merge_ledger_batch(spark: SparkSession, root: str, batch: DataFrame) -> bool:
    """Merge one batch of raw ledger lines into the monthly item sales under ``root``.

    A batch is a range of line numbers. Its sums per (item, month) are stored, and every eight stored
    sums of one level are added up into one of the next, so that reads touch few of them however many
    batches there were, and a merge rewrites old sums only now and then. Sums count once the batch is
    committed; a merge that was cut off before is done again and overwrites what it left.

    Returns False, changing nothing, for a batch without lines or one merged before. A batch that
    shares only some of its range with an earlier one is refused.
    """
    lo, hi = batch.agg(F.min("line_no"), F.max("line_no")).first()
    if lo is None:
        return False
    unit = f"{lo}_to_{hi}"
    merged = committed(spark, root)
    for known, _ in merged:
        if known == unit:
            return False
        first, last = map(int, known.split("_to_"))
        if lo <= last and first <= hi:
            raise ValueError(f"lines {lo} to {hi} overlap the merged batch of lines {first} to {last}")
    n = len(merged)
    monthly_item_sales(clean_lines(batch)).write.mode("overwrite").parquet(_sums_path(root, 0, n))
    level = 1
    while (n + 1) % FAN_IN**level == 0:
        number = n // FAN_IN**level
        parts = [_sums_path(root, level - 1, number * FAN_IN + i) for i in range(FAN_IN)]
        _add_up(spark, parts).write.mode("overwrite").parquet(_sums_path(root, level, number))
        level += 1
    commit(spark, root, unit, n)
    return True


def line_batches(ledger: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Consecutive line_no ranges that split the ledger into ``n_batches`` arrival batches."""
    b = ledger.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).collect()[0]
    if b.lo is None:
        return []
    step = (b.hi - b.lo) // n_batches + 1
    return [(b.lo + i * step, b.lo + (i + 1) * step - 1) for i in range(n_batches)]


def ledger_monthly_upsert(spark: SparkSession, base_dir: str, n_batches: int = 4) -> DataFrame:
    """Monthly item sales kept current by merging the ledger in line_no batches."""
    root = work_path(spark, "ledger_monthly_upsert", unique=True)
    ledger = read_table(spark, base_dir, "sales_ledger")
    for lo, hi in line_batches(ledger, n_batches):
        merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(lo, hi)))
    return read_monthly_sales(spark, root)


def read_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """(item, month) with the sums of all merged batches; those of an unfinished merge don't count."""
    live = _live_sums(len(committed(spark, root)))
    if not live:
        return spark.createDataFrame([], "item string, month date, net_quantity double, returned_quantity double, n_lines bigint, revenue double")
    return _add_up(spark, [_sums_path(root, *at) for at in live])
