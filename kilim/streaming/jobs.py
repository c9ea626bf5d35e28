"""Structured Streaming jobs: ledger ingest, order enrichment with live tiers, workbook planning.

Each job reads its input as a file stream with an explicit schema, keeps a checkpoint, and
writes exactly once: the ledger ingest through file sinks (their own commit log), the other two
through ``foreachBatch`` handlers that overwrite per-batch partitions and commit afterwards, so a
batch redone after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.plans.ledger import CLEAN_COLUMNS, clean_lines, rejected_lines
from kilim.plans.orders import ENRICHED_COLUMNS, kept_lines, tier_customers
from kilim.plans.planning import build_plan, rounded_plan
from kilim.session import work_path
from kilim.sources.tables import read_stream
from kilim.streaming.commit_log import commit, committed


def _run(queries, trigger_once: bool) -> None:
    for q in queries:
        if trigger_once:
            q.awaitTermination()


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ---------------------------------------------------------------- ledger ingest
def start_ledger_ingest(spark: SparkSession, source: str, out_root: str, available_now: bool = True,
                        interval: str = "1 minute", max_files: int | None = None):
    """Stream ledger lines from ``source``: clean lines by month, rejects to a quarantine table."""
    lines = read_stream(spark, source, "sales_ledger", max_files)
    clean = clean_lines(lines).select(*CLEAN_COLUMNS)
    rejects = rejected_lines(lines)
    q1 = _trigger(
        clean.writeStream.format("parquet").partitionBy("month")
        .option("path", os.path.join(out_root, "clean_lines"))
        .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "clean_lines")),
        available_now, interval,
    ).start()
    q2 = _trigger(
        rejects.writeStream.format("parquet")
        .option("path", os.path.join(out_root, "rejected_lines"))
        .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "rejected_lines")),
        available_now, interval,
    ).start()
    return [q1, q2]


def read_ingested(spark: SparkSession, out_root: str, which: str = "clean_lines") -> DataFrame:
    df = spark.read.parquet(os.path.join(out_root, which))
    if which == "clean_lines":
        df = df.withColumn("month", F.col("month").cast("date")).select(*CLEAN_COLUMNS)
    return df


def incremental_ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ledger lines produced by the streaming ingest over the whole ledger."""
    root = work_path(spark, "incremental_ledger_ingest", unique=True)
    _run(start_ledger_ingest(spark, base_dir, root), True)
    return read_ingested(spark, root)


# ---------------------------------------------------------------- order enrichment
class OrderEnrichment:
    """foreachBatch handler keeping enriched rows, customer totals and tiers current.

    Per batch N: the batch's kept rows go to partition batch_id=N of the row table; customer
    totals after N = totals after the last committed batch + this batch's totals; tiers are
    recomputed from those totals (exact row-weighted edges). The current enriched table is the
    row table joined with the latest committed tiers.
    """

    def __init__(self, root: str):
        self.root = root

    def path(self, *p: str) -> str:
        return os.path.join(self.root, *p)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = committed(spark, self.root)
        if any(seq == batch_id for _, seq in done):
            return
        kept = kept_lines(batch).withColumn("batch_id", F.lit(batch_id))
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path("rows"))
        add = kept.groupBy("customer_id").agg(
            F.sum(F.col("sales").cast("decimal(38,2)")).alias("total"), F.count(F.lit(1)).alias("n_rows")
        )
        prior = [seq for _, seq in done if seq < batch_id]
        if prior:
            add = spark.read.parquet(self.path("totals", f"v={prior[-1]}")).unionByName(add)
        totals = add.groupBy("customer_id").agg(F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows"))
        totals.write.mode("overwrite").parquet(self.path("totals", f"v={batch_id}"))
        t = spark.read.parquet(self.path("totals", f"v={batch_id}")).select(
            "customer_id", F.col("total").cast("double").alias("customer_total"), "n_rows"
        )
        tier_customers(t).write.mode("overwrite").parquet(self.path("tiers", f"v={batch_id}"))
        commit(spark, self.root, str(batch_id), batch_id)


def current_enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """The published enriched table: committed rows joined with the latest committed tiers."""
    done = committed(spark, root)
    last = done[-1][1]
    rows = spark.read.parquet(os.path.join(root, "rows")).where(F.col("batch_id") <= last)
    tiers = spark.read.parquet(os.path.join(root, "tiers", f"v={last}"))
    return rows.join(tiers, "customer_id").select(*ENRICHED_COLUMNS)


def start_order_enrichment(spark: SparkSession, source: str, root: str, available_now: bool = True,
                           interval: str = "1 minute", max_files: int | None = None):
    stream = read_stream(spark, source, "store_orders", max_files)
    w = stream.writeStream.foreachBatch(OrderEnrichment(root)).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return [_trigger(w, available_now, interval).start()]


def streaming_order_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders as published by the streaming job after reading the whole extract."""
    root = work_path(spark, "streaming_order_enrichment", unique=True)
    _run(start_order_enrichment(spark, base_dir, root), True)
    return current_enriched_orders(spark, root)


# ---------------------------------------------------------------- workbook planning
PROGRAM_SHEET, QUEUE_SHEET = "programs", "queue"


class WorkbookPlanner:
    """foreachBatch handler planning each workbook once both of its sheets have arrived.

    Sheet rows are staged per source_file (dynamic overwrite, so a redone batch replaces its
    staging). Workbooks complete and not yet planned are planned and written to partition
    (snapshot_date, plan_batch=N); the batch is committed afterwards.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = committed(spark, self.root)
        if any(seq == batch_id for _, seq in done):
            return
        from kilim.sources.tables import LOOM_PROGRAMS, LOOM_QUEUE


        def stage(sheet):
            return os.path.join(self.root, "stage", sheet)

        for sheet, schema in ((PROGRAM_SHEET, LOOM_PROGRAMS), (QUEUE_SHEET, LOOM_QUEUE)):
            part = batch.where(F.col("sheet") == sheet).select(*schema.fieldNames())
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(stage(sheet))
        # Only workbooks with a sheet in this batch can become complete now; the list is bounded
        # by the files of one micro-batch and prunes the staged partitions that are read.
        batch_files = [r.source_file for r in batch.select("source_file").distinct().collect()]
        if not batch_files:
            commit(spark, self.root, str(batch_id), batch_id)
            return
        try:
            programs = spark.read.schema(LOOM_PROGRAMS).parquet(stage(PROGRAM_SHEET)).where(F.col("source_file").isin(batch_files))
            queue = spark.read.schema(LOOM_QUEUE).parquet(stage(QUEUE_SHEET)).where(F.col("source_file").isin(batch_files))
        except AnalysisException:  # one of the sheets has not arrived yet for any workbook
            commit(spark, self.root, str(batch_id), batch_id)
            return
        ready = programs.select("source_file").distinct().join(queue.select("source_file").distinct(), "source_file")
        plan_path = os.path.join(self.root, "plan")
        try:
            planned = spark.read.parquet(plan_path).where(
                (F.col("plan_batch") < batch_id) & F.col("source_file").isin(batch_files)).select("source_file").distinct()
            ready = ready.join(planned, "source_file", "left_anti")
        except AnalysisException:  # nothing planned yet
            pass
        p = build_plan(programs.join(ready, "source_file", "left_semi"), queue.join(ready, "source_file", "left_semi"))
        plan = rounded_plan(p["plan"]).withColumn("plan_batch", F.lit(batch_id))
        plan.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "snapshot_date", "plan_batch").parquet(plan_path)
        commit(spark, self.root, str(batch_id), batch_id)


def start_workbook_planning(spark: SparkSession, source: str, root: str, available_now: bool = True,
                            interval: str = "1 minute", max_files: int | None = None):
    programs = read_stream(spark, source, "loom_programs", max_files).withColumn("sheet", F.lit(PROGRAM_SHEET))
    queue = read_stream(spark, source, "loom_queue", max_files).withColumn("sheet", F.lit(QUEUE_SHEET))
    both = programs.unionByName(queue, allowMissingColumns=True)
    w = both.writeStream.foreachBatch(WorkbookPlanner(root)).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return [_trigger(w, available_now, interval).start()]


def read_streamed_plans(spark: SparkSession, root: str) -> DataFrame:
    done = committed(spark, root)
    last = done[-1][1] if done else -1
    plan = spark.read.parquet(os.path.join(root, "plan")).where(F.col("plan_batch") <= last)
    return plan.select("source_file", "machine", F.col("snapshot_date").cast("date").alias("snapshot_date"),
                       "free_hours", "allocated_hours", "n_programs", "programs", "covered")


def streaming_plan_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loom plans emitted by the streaming planner after both sheets of every workbook arrived."""
    root = work_path(spark, "streaming_plan_snapshots", unique=True)
    _run(start_workbook_planning(spark, base_dir, root), True)
    return read_streamed_plans(spark, root)
