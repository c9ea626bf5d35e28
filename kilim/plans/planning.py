"""Production planning for looms.

For every allocation workbook (one plant, one day) and every listed loom, the loom's free time
runs from the end of its queue to 09:00 the next day. Pending programs fill it tier by tier,
tiers being fabric widths from narrowest to widest: a tier whose total is below the hours still
needed is taken whole; the first tier that reaches the need contributes its smallest covering
subset of at most six programs (or nothing), and planning of that loom stops. The plan then
yields area KPIs of the woven programs and several audits of the workbooks.

Everything is keyed by (source_file, machine); tier totals and running sums are aggregates and
windows, and only the rows of each loom's boundary tier go to the exact-cover Python stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilim.functions.area import fabric_area, gross_area, lane_count
from kilim.functions.dates import deadline_at, hours_between, parse_queue_end, snapshot_date
from kilim.functions.numbers import round2
from kilim.functions.text import LISTED_LOOMS, is_listed_loom, listed_loom_filter, plant_of, trim_unicode
from kilim.operators.cover import min_cover
from kilim.sources.sinks import write_partitioned
from kilim.sources.tables import read_table

LOOM = ["source_file", "machine"]
MAX_PROGRAMS = 6


# ---------------------------------------------------------------- free time
def queue_heads(queue: DataFrame, looms=LISTED_LOOMS) -> DataFrame:
    """Each listed loom's queue row with the lowest row_seq, per workbook."""
    listed = queue.where(listed_loom_filter("machine", looms))
    return listed.groupBy(*LOOM).agg(F.min_by("queue_end", "row_seq").alias("queue_end"))


def free_time(queue: DataFrame, looms=LISTED_LOOMS, hour: int = 9) -> DataFrame:
    """source_file, machine, snapshot_date, queue_end_at, deadline, free_hours (unrounded)."""
    heads = queue_heads(queue, looms)
    return heads.select(
        *LOOM,
        snapshot_date("source_file").alias("snapshot_date"),
        parse_queue_end("queue_end").alias("queue_end_at"),
    ).withColumn("deadline", deadline_at("snapshot_date", hour)).withColumn(
        "free_hours", hours_between("queue_end_at", "deadline")
    )


def loom_free_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle-time report: queue end, deadline and free hours of every listed loom per workbook."""
    f = free_time(read_table(spark, base_dir, "loom_queue"))
    return f.select(
        *LOOM, "snapshot_date", "queue_end_at", "deadline",
        round2("free_hours").alias("free_hours"), (round2("free_hours") > 0).alias("has_free"),
    )


# ---------------------------------------------------------------- backlog
def candidate_programs(programs: DataFrame, looms=LISTED_LOOMS) -> DataFrame:
    """Program rows of listed looms with known, non-negative hours; tier = fabric_cm, missing as 0."""
    return programs.where(listed_loom_filter("machine", looms) & (F.col("hours") >= 0)).select(
        *LOOM, "row_seq", "program", "hours", F.coalesce("fabric_cm", F.lit(0.0)).alias("tier")
    )


def tier_backlog(cands: DataFrame) -> DataFrame:
    """Per loom and tier: programs, tier hours, and running hours over this and lower tiers."""
    t = cands.groupBy(*LOOM, "tier").agg(
        F.count(F.lit(1)).alias("n_programs"), F.sum("hours").alias("tier_hours")
    )
    w = Window.partitionBy(*LOOM).orderBy("tier")
    return t.withColumn("cum_hours", F.sum("tier_hours").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "lower_hours", F.coalesce(F.sum("tier_hours").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    )


def program_tier_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending backlog per loom, workbook and fabric tier with running hours across tiers."""
    b = tier_backlog(candidate_programs(read_table(spark, base_dir, "loom_programs")))
    return b.select(*LOOM, "tier", "n_programs", "tier_hours", "cum_hours")


# ---------------------------------------------------------------- the plan
PROGRAM_FIELDS = ["row_seq", "program", "hours", "fabric_cm", "path_def", "loom_width_cm", "length_cm",
                  "lane1_cm", "lane2_cm", "lane3_cm"]


def plan_rows(programs: DataFrame, queue: DataFrame, max_programs: int = MAX_PROGRAMS) -> DataFrame:
    """Every program row of every loom with free time, marked with how the plan uses it.

    The loom's first queue row gives its free time; the program rows of the loom (all of them,
    also those never planned) are joined on, so one hash partitioning by (source_file, machine)
    carries the tier windows, the grouped exact-cover stage and all later per-loom aggregates
    without another shuffle. A loom without program rows keeps one row with null program fields.
    Columns added: candidate, tier, tier_hours, need, selection ('whole', 'boundary' or NULL),
    picked, chosen (the boundary cover's row_seq list) and covered_boundary.
    """
    free = free_time(queue).where(F.col("free_hours") > 0).select(*LOOM, "snapshot_date", "free_hours")
    progs = programs.where(listed_loom_filter("machine")).select(*LOOM, *PROGRAM_FIELDS)
    rows = free.join(progs, LOOM, "left")
    cand = F.coalesce(F.col("hours") >= 0, F.lit(False))
    rows = rows.withColumn("candidate", cand).withColumn("tier", F.when(cand, F.coalesce("fabric_cm", F.lit(0.0))))
    hours = F.when(F.col("candidate"), F.col("hours"))
    rows = rows.withColumn("tier_hours", F.sum(hours).over(Window.partitionBy(*LOOM, "tier")))
    upto = Window.partitionBy(*LOOM).orderBy(F.asc_nulls_first("tier")).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("need", F.col("free_hours") - (F.sum(hours).over(upto) - F.col("tier_hours")))
    rows = rows.withColumn("whole", F.col("candidate") & (F.col("tier_hours") < F.col("need")))
    rows = rows.withColumn(
        "boundary_tier", F.min(F.when(F.col("candidate") & ~F.col("whole"), F.col("tier"))).over(Window.partitionBy(*LOOM))
    )
    in_boundary = F.col("candidate") & (F.col("tier") == F.col("boundary_tier"))
    cover = min_cover(rows.where(in_boundary), LOOM, "row_seq", "hours", "need", max_programs)
    cover = cover.select(*LOOM, F.col("chosen"), F.col("covered").alias("covered_boundary"))
    rows = rows.join(cover, LOOM, "left")
    whole = F.col("whole") & (F.col("boundary_tier").isNull() | (F.col("tier") < F.col("boundary_tier")))
    boundary = in_boundary & F.coalesce(F.array_contains("chosen", F.col("row_seq")), F.lit(False))
    rows = rows.withColumn("selection", F.when(whole, "whole").when(boundary, "boundary"))
    return rows.withColumn("picked", F.col("selection").isNotNull())


def plan_outputs(rows: DataFrame) -> dict[str, DataFrame]:
    """Plan, assignments, boundary covers and area KPI (all unrounded) from ``plan_rows``."""
    picked = rows.where(F.col("picked"))
    assignments = picked.withColumn(
        "position", F.row_number().over(Window.partitionBy(*LOOM).orderBy("hours", "tier", "row_seq")).cast("int")
    )
    pick = F.col("picked")
    plan = rows.groupBy(*LOOM).agg(
        F.first("snapshot_date").alias("snapshot_date"),
        F.first("free_hours").alias("free_hours"),
        F.coalesce(F.sum(F.when(pick, F.col("hours"))), F.lit(0.0)).alias("allocated_hours"),
        F.count_if(pick).cast("int").alias("n_programs"),
        F.transform(
            F.array_sort(F.collect_list(F.when(pick, F.struct("hours", "tier", "row_seq", "program")))),
            lambda s: s["program"],
        ).alias("programs"),
        F.sum(F.when(F.col("candidate"), F.col("hours"))).alias("backlog_hours"),
    ).withColumn("covered", F.col("allocated_hours") >= F.col("free_hours"))
    in_boundary = F.col("candidate") & (F.col("tier") == F.col("boundary_tier"))
    cover = rows.where(in_boundary).groupBy(*LOOM).agg(
        F.first("tier").alias("boundary_tier"), F.first("need").alias("need"), F.first("chosen").alias("chosen"),
        F.coalesce(F.sum(F.when(pick, F.col("hours"))), F.lit(0.0)).alias("chosen_total"),
        F.first("covered_boundary").alias("covered"),
    )
    ids = F.collect_set(F.when(pick, F.col("program"))).over(Window.partitionBy(*LOOM))
    kpi_rows = rows.withColumn("__ids", ids).where(
        F.array_contains("__ids", F.col("program")) & F.col("loom_width_cm").isNotNull()
        & F.col("length_cm").isNotNull() & F.col("fabric_cm").isNotNull()
    )
    kpi = with_program_area(kpi_rows).groupBy(*LOOM).agg(
        F.first("snapshot_date").alias("snapshot_date"),
        F.sum("gross_m2").alias("gross_m2"),
        F.when(F.count_if(F.col("fabric_m2").isNull()) == 0, F.sum("fabric_m2")).alias("fabric_m2"),
    ).where(F.col("gross_m2") != 0).withColumn("fabric_pct", F.lit(100.0) * F.col("fabric_m2") / F.col("gross_m2"))
    return {"plan": plan, "assignments": assignments, "cover": cover, "kpi": kpi}


def build_plan(programs: DataFrame, queue: DataFrame, max_programs: int = MAX_PROGRAMS) -> dict[str, DataFrame]:
    """All plan outputs (unrounded hours) from the two workbook sheets."""
    return plan_outputs(plan_rows(programs, queue, max_programs))


def _plan(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return build_plan(read_table(spark, base_dir, "loom_programs"), read_table(spark, base_dir, "loom_queue"))


def rounded_plan(plan: DataFrame) -> DataFrame:
    return plan.select(
        *LOOM, "snapshot_date", round2("free_hours").alias("free_hours"),
        round2("allocated_hours").alias("allocated_hours"), "n_programs", "programs", "covered",
    )


def plan_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """One plan row per workbook and listed loom with free time: hours, programs and coverage."""
    return rounded_plan(_plan(spark, base_dir)["plan"])


def plan_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan in long form: one row per chosen program row with its tier and place in the list."""
    a = _plan(spark, base_dir)["assignments"]
    return a.select(*LOOM[:1], "row_seq", "machine", "program", "hours", "tier", "selection", "position")


def plan_production_partial_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan with each loom's program rows that have no or negative hours, for planners to review."""
    row = F.struct("row_seq", "program")
    unusable = (
        read_table(spark, base_dir, "loom_programs")
        .where(listed_loom_filter("machine") & (F.col("hours").isNull() | (F.col("hours") < 0)))
        .groupBy(*LOOM)
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(row)).alias("rows"))
    )
    both = plan_production(spark, base_dir).join(unusable, LOOM, "full_outer")
    return both.select(
        *LOOM, F.coalesce("snapshot_date", snapshot_date("source_file")).alias("snapshot_date"),
        "free_hours", "allocated_hours", "n_programs", "programs", "covered",
        F.coalesce("n", F.lit(0)).alias("n_unusable"),
        F.coalesce(F.col("rows.program"), F.array().cast("array<string>")).alias("unusable_programs"),
    )


def plan_execution_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each loom's plan is gone from the plant's next workbook, so presumably woven."""
    listed = read_table(spark, base_dir, "loom_programs").select("source_file", "program").distinct()
    order = Window.partitionBy(plant_of("source_file")).orderBy("source_file")
    following = listed.select("source_file").distinct().withColumn("next_file", F.lead("source_file").over(order))
    chosen = plan_assignments(spark, base_dir).join(following.where("next_file is not null"), "source_file")
    pending = listed.select(F.col("source_file").alias("next_file"), "program", F.lit(True).alias("pending"))
    finished = F.col("pending").isNull()
    sums = chosen.join(pending, ["next_file", "program"], "left").groupBy(*LOOM, "next_file").agg(
        F.count(F.lit(1)).alias("n_chosen"), F.count_if(finished).alias("n_finished"),
        F.sum("hours").alias("chosen_hours"), F.sum(F.when(finished, F.col("hours")).otherwise(0.0)).alias("finished_hours"),
    )
    return sums.withColumn("finished_pct", F.try_divide(F.lit(100.0) * F.col("finished_hours"), F.col("chosen_hours")))


def boundary_min_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loom: the exact smallest-total set of at most six boundary-tier programs covering the need."""
    c = _plan(spark, base_dir)["cover"]
    return c.select(
        *LOOM, "boundary_tier", F.col("need").alias("need_hours"), "chosen",
        F.col("chosen_total").alias("chosen_hours"), "covered",
    )


def plan_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Looms whose plan leaves free hours unfilled, with the shortfall and the reason."""
    gaps = _plan(spark, base_dir)["plan"].where(~F.col("covered"))
    reason = (
        F.when(F.col("backlog_hours").isNull(), "no programs")
        .when(F.col("backlog_hours") < F.col("free_hours"), "short backlog")
        .otherwise("six cap")
    )
    return gaps.select(
        *LOOM, round2("free_hours").alias("free_hours"), round2("allocated_hours").alias("allocated_hours"),
        round2(F.col("free_hours") - F.col("allocated_hours")).alias("shortfall_hours"), reason.alias("reason"),
    )


# ---------------------------------------------------------------- areas
def with_program_area(programs: DataFrame) -> DataFrame:
    return programs.withColumn("n_lanes", lane_count("path_def")).withColumn(
        "gross_m2", gross_area("loom_width_cm", "length_cm")
    ).withColumn("fabric_m2", fabric_area("path_def", "fabric_cm", "length_cm"))


def program_fabric_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross and fabric area of every program row from its lane layout and lengths."""
    p = with_program_area(read_table(spark, base_dir, "loom_programs"))
    return p.select("source_file", "row_seq", "n_lanes", "gross_m2", "fabric_m2")


def area_kpi(programs: DataFrame, plan_assignments_df: DataFrame) -> DataFrame:
    """Unrounded gross, fabric and share per planned loom over every row of a chosen program id."""
    chosen_ids = plan_assignments_df.select(*LOOM, "program").distinct()
    rows = programs.where(listed_loom_filter("machine")).join(chosen_ids, [*LOOM, "program"], "left_semi")
    rows = with_program_area(
        rows.where(F.col("loom_width_cm").isNotNull() & F.col("length_cm").isNotNull() & F.col("fabric_cm").isNotNull())
    )
    k = rows.groupBy(*LOOM).agg(
        F.sum("gross_m2").alias("gross_m2"),
        F.when(F.count_if(F.col("fabric_m2").isNull()) == 0, F.sum("fabric_m2")).alias("fabric_m2"),
    ).where(F.col("gross_m2") != 0)
    return k.withColumn("fabric_pct", F.lit(100.0) * F.col("fabric_m2") / F.col("gross_m2")).withColumn(
        "snapshot_date", snapshot_date("source_file")
    )


def rounded_kpi(kpi: DataFrame) -> DataFrame:
    return kpi.select(*LOOM, "snapshot_date", round2("gross_m2").alias("gross_m2"),
                      round2("fabric_m2").alias("fabric_m2"), round2("fabric_pct").alias("fabric_pct"))


def loom_area_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned loom and workbook: gross woven area, fabric area and fabric share."""
    return rounded_kpi(_plan(spark, base_dir)["kpi"])


def run_production_planning(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The planning job: write the plan, its assignments and the area KPI, partitioned by snapshot_date.

    The marked program rows are checkpointed once to the shared folder, so the plan and the KPI
    are derived from the same plan without recomputing the cover search. A rerun of a snapshot
    replaces its partitions (dynamic overwrite).
    """
    from kilim.session import shared_root

    shared_root(spark)
    rows = plan_rows(read_table(spark, base_dir, "loom_programs"), read_table(spark, base_dir, "loom_queue")).checkpoint()
    p = plan_outputs(rows)
    paths = {k: os.path.join(out_dir, k) for k in ("plan", "assignments", "loom_area_kpi")}
    write_partitioned(rounded_plan(p["plan"]), paths["plan"], "snapshot_date")
    write_partitioned(p["assignments"].select(
        *LOOM, "snapshot_date", "row_seq", "program", "hours", "tier", "selection", "position"), paths["assignments"], "snapshot_date")
    write_partitioned(rounded_kpi(p["kpi"]), paths["loom_area_kpi"], "snapshot_date")
    return paths


# ---------------------------------------------------------------- history and daily KPI
def machine_plan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per plant and loom across snapshot days: plans, mean free and allocated hours, fill rate."""
    plan = _plan(spark, base_dir)["plan"].withColumn("plant", plant_of("source_file"))
    return plan.groupBy("plant", "machine").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.avg("free_hours").alias("avg_free_hours"),
        F.avg("allocated_hours").alias("avg_allocated_hours"),
        (F.lit(100.0) * F.try_divide(F.sum("allocated_hours"), F.sum("free_hours"))).alias("fill_pct"),
        F.count_if(~F.col("covered")).alias("n_uncovered"),
    )


def plant_daily_plan_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per plant and day: planned looms, free, allocated and idle hours, and area KPI totals."""
    p = _plan(spark, base_dir)
    key = ["plant", "snapshot_date"]
    plan = p["plan"].withColumn("plant", plant_of("source_file")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_looms"),
        F.sum("free_hours").alias("free_hours"),
        F.sum("allocated_hours").alias("allocated_hours"),
        F.count_if(~F.col("covered")).alias("n_uncovered"),
    )
    known = F.col("fabric_m2").isNotNull()
    kpi = p["kpi"].withColumn("plant", plant_of("source_file")).groupBy(*key).agg(
        F.sum("gross_m2").alias("gross_m2"),
        F.sum(F.when(known, F.col("fabric_m2"))).alias("fabric_m2"),
        F.count_if(~known).alias("kpi_null_looms"),
        F.sum(F.when(known, F.col("gross_m2"))).alias("known_gross"),
    )
    out = plan.join(kpi, key, "left")
    return out.select(
        *key, "n_looms", "free_hours", "allocated_hours",
        (F.col("free_hours") - F.col("allocated_hours")).alias("idle_hours"), "n_uncovered",
        "gross_m2", "fabric_m2", F.coalesce("kpi_null_looms", F.lit(0)).cast("bigint").alias("kpi_null_looms"),
        (F.lit(100.0) * F.try_divide(F.col("fabric_m2"), F.col("known_gross"))).alias("fabric_pct"),
    )


# ---------------------------------------------------------------- workbook audits
def snapshot_file_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of allocation workbooks: plant, snapshot date, label, deadline and sheet row counts."""
    p = read_table(spark, base_dir, "loom_programs").groupBy("source_file").agg(F.count(F.lit(1)).alias("program_rows"))
    q = read_table(spark, base_dir, "loom_queue").groupBy("source_file").agg(F.count(F.lit(1)).alias("queue_rows"))
    files = p.join(q, "source_file", "full_outer")
    d = snapshot_date("source_file")
    return files.select(
        "source_file", plant_of("source_file").alias("plant"), d.alias("snapshot_date"),
        F.date_format(d, "dd.MM.yyyy").alias("label"), deadline_at(d).alias("deadline"),
        F.coalesce("program_rows", F.lit(0)).alias("program_rows"),
        F.coalesce("queue_rows", F.lit(0)).alias("queue_rows"),
    )


def loom_queue_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook: off-list queue rows, missing looms, looms without a usable or future queue end."""
    queue = read_table(spark, base_dir, "loom_queue")
    rows = queue.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~is_listed_loom("machine")).alias("n_offlist_rows")
    )
    f = free_time(queue).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_listed_looms"),
        F.count_if(F.col("free_hours").isNull()).alias("n_no_end"),
        F.count_if(F.col("free_hours") <= 0).alias("n_past_deadline"),
        F.count_if(F.col("free_hours") > 0).alias("n_free"),
    )
    out = rows.join(f, "source_file", "left")

    def z(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return out.select(
        "source_file", "n_rows", "n_offlist_rows", z("n_listed_looms").alias("n_listed_looms"),
        (F.lit(len(LISTED_LOOMS)) - z("n_listed_looms")).cast("bigint").alias("n_missing_looms"),
        z("n_no_end").alias("n_no_end"), z("n_past_deadline").alias("n_past_deadline"), z("n_free").alias("n_free"),
    )


def loom_program_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook: off-list looms, unusable hours, missing tiers and areas, repeated program ids."""
    p = with_program_area(read_table(spark, base_dir, "loom_programs"))
    first_seen = F.row_number().over(Window.partitionBy("source_file", "machine", "program").orderBy("row_seq"))
    p = p.withColumn("repeat", F.col("machine").isNotNull() & (first_seen > 1))
    listed = is_listed_loom("machine")
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~listed).alias("n_offlist_rows"),
        F.count_if(F.col("hours").isNull() | (F.col("hours") < 0)).alias("n_bad_hours"),
        F.count_if(F.col("hours") == 0).alias("n_zero_hours"),
        F.count_if(F.col("fabric_cm").isNull()).alias("n_null_fabric"),
        F.count_if(F.col("fabric_m2").isNull()).alias("n_no_area"),
        F.count_if(F.col("repeat")).alias("n_repeat_programs"),
        F.count_distinct(F.when(listed & (F.col("hours") >= 0), F.col("machine"))).alias("n_candidate_looms"),
    )


def program_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backlog churn between each workbook of a plant and the plant's previous workbook."""
    p = read_table(spark, base_dir, "loom_programs").where(F.col("machine").isNotNull())
    p = p.withColumn("machine", trim_unicode("machine"))
    state = p.groupBy("source_file", "machine", "program").agg(
        F.count(F.lit(1)).alias("n_rows"),
        round2(F.sum("hours")).alias("hours"),
    )
    files = p.select("source_file").distinct().withColumn("plant", plant_of("source_file"))
    w = Window.partitionBy("plant").orderBy("source_file")
    files = files.withColumn("prev_file", F.lag("source_file").over(w)).withColumn("next_file", F.lead("source_file").over(w))
    cur = state.join(files.select("source_file", "prev_file"), "source_file").where(F.col("prev_file").isNotNull())
    cur = cur.select("source_file", "machine", "program", F.col("hours").alias("new_hours"), F.col("n_rows").alias("new_rows"))
    old = state.join(files.select("source_file", "next_file"), "source_file").where(F.col("next_file").isNotNull())
    old = old.select(F.col("next_file").alias("source_file"), "machine", "program",
                     F.col("hours").alias("old_hours"), F.col("n_rows").alias("old_rows"))
    both = cur.join(old, ["source_file", "machine", "program"], "full_outer")
    change = (
        F.when(F.col("old_rows").isNull(), "added")
        .when(F.col("new_rows").isNull(), "removed")
        .when(~F.col("old_hours").eqNullSafe(F.col("new_hours")) | (F.col("old_rows") != F.col("new_rows")), "changed")
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    out = out.join(files.select("source_file", "plant", "prev_file"), "source_file")
    return out.select("plant", "source_file", "prev_file", "machine", "program", "change",
                      "old_hours", "old_rows", "new_hours", "new_rows")
