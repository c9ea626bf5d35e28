"""Backtest of the per-series forecast over several months, each with what was known at the time.

All months are worked on in one pass: every cutoff month gets a copy of the ledger lines up to it,
in which items, collections, designs and sizes carry the month in front of their names. Panels,
features, forests and ranks of different cutoffs thus stay apart in the same tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.plans.forecast import N_TREES, SEED, rank_evaluation, rank_metrics, series_forecasts
from kilim.plans.ledger import PANEL_LINE_COLUMNS, SERIES, clean_lines, feature_panel, monthly_facts, panel_from_facts, with_amounts
from kilim.session import materialize
from kilim.sources.tables import read_table

N_CUTOFFS = 5
SHORT_SERIES = 6  # series with so many panel rows or fewer aren't forecast
NAMED = ("item", "collection", "design", "size")


def as_known(rows: DataFrame, cutoffs: list[date]) -> DataFrame:
    """For each cutoff its own copy of the rows up to it, with the cutoff in front of all names."""
    later = F.filter(F.array(*map(F.lit, cutoffs)).cast("array<date>"), lambda c: c >= F.col("month"))
    rows = rows.withColumn("cutoff", F.explode(later))
    return rows.withColumns({c: F.concat(F.col("cutoff").cast("string"), F.lit(" "), F.col(c)) for c in NAMED if c in rows.columns})


def _cutoff_of(name: str) -> F.Column:
    return F.substring(name, 1, 10).cast("date")


def backtest_forecasts(ledger: DataFrame, n_cutoffs: int = N_CUTOFFS, short: int = SHORT_SERIES,
                       n_trees: int = N_TREES, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(forecasts, panel): forecast_raw of every long enough series for each of the latest months,
    and the panels that they are judged by. Both are stored; names carry the cutoff month.
    """
    lines = materialize(with_amounts(clean_lines(ledger)).select(*PANEL_LINE_COLUMNS), "backtest-lines")
    facts = monthly_facts(lines)
    cutoffs = facts.agg(F.max("month").alias("hi"), F.min("month").alias("lo")).select(
        F.slice(F.reverse(F.sequence("lo", "hi", F.expr("interval 1 month"))), 1, n_cutoffs)).first()[0] or []
    panel = panel_from_facts(as_known(facts, cutoffs))
    panel = materialize(panel.withColumn("cutoff", _cutoff_of("item")).where("month <= cutoff"), "backtest-panel")
    features = feature_panel(ledger, (as_known(lines, cutoffs), panel), stats_before=F.col("cutoff"), per=("cutoff",))
    long = panel.groupBy(*SERIES).agg(F.count("*").alias("n")).where(F.col("n") > short).select(*SERIES)
    features = materialize(features.join(long, SERIES, "left_semi"), "backtest-features")
    forecasts = series_forecasts(features, None, cutoff=F.col("cutoff"), n_trees=n_trees, seed=seed, leak_free=True)
    return materialize(forecasts, "backtest-forecasts"), panel


def backtest_scores(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per cutoff month: series forecast and skipped, rank scores and mean absolute error."""
    judged = rank_evaluation(forecasts.select(*SERIES, "forecast_raw"), panel, F.col("cutoff"), all_series=False)
    judged = judged.withColumn("cutoff_month", _cutoff_of("design"))
    errors = judged.groupBy("cutoff_month").agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"))
    series = panel.where("design is not null and size is not null").groupBy(F.col("cutoff").alias("cutoff_month")).agg(
        F.count_distinct(*SERIES).alias("n_all"))
    scores = series.join(rank_metrics(judged, "cutoff_month"), "cutoff_month", "left").join(errors, "cutoff_month", "left")
    n = F.coalesce("n_series", F.lit(0))
    return scores.select("cutoff_month", n.alias("n_series"), (F.col("n_all") - n).alias("n_short"),
                         "mean_rank_error", "exact_rank_pct", "rank_score", "mae")


def forecast_rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the per-series forest forecast for each of the five latest months."""
    return backtest_scores(*backtest_forecasts(read_table(spark, base_dir, "sales_ledger")))
