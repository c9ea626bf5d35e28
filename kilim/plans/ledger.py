"""Sales ledger: cleaning, the item-by-month panel and forecast features.

Cleaning reads the sale date, drops undated lines, the excluded (partial) month and lines whose
size has no whole-number length, converts roll metres to pieces and cleans collection labels.
The panel holds every item in every month of the ledger's range with net sales (target) and
positive sales (quantity); features are calendar parts, monthly price and cost ratio, season
flags, the design's recent mean, the collection's trailing mean and calendar lags of design and
item sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilim.functions.dates import month_start, parse_ledger_period, season_of
from kilim.functions.numbers import clip, locale_number, plain_decimal, signed_divide
from kilim.functions.text import clean_collection
from kilim.operators.correlation import correlation_matrix
from kilim.operators.duplicates import repeated_groups
from kilim.operators.profile import profile_table
from kilim.operators.trend import densify, trend_table
from kilim.session import materialize
from kilim.sources.tables import read_table
from kilim.sources.workbooks import stored_workbooks

EXCLUDED_MONTHS = ("2025-01-01",)  # partial month at the end of the export
PRICE_BOUNDS = (40000.0, 700000.0)  # price per square metre is clipped into this range
ROLL_THRESHOLD_CM = 1000  # lengths above this are rolls sold by the metre
CUTOFF_MONTH = "2024-12-01"  # first holdout month of the forecast
FEATURES = [
    "year", "month_no", "cost_ratio", "price", "season_high", "season_low", "season_mid",
    "design_mean", "collection_mean", "design_lag1", "design_lag2", "design_lag3",
    "item_lag1", "item_lag2", "item_lag3",
]
SERIES = ["size", "design"]


# ---------------------------------------------------------------- line cleaning
def size_length(size) -> F.Column:
    """Whole-number length after the first upper-case 'X' of a size; NULL when not well formed."""
    s = F.col(size) if isinstance(size, str) else size
    after = F.expr(f"substr({size}, instr({size}, 'X') + 1)") if isinstance(size, str) else None
    ok = s.isNotNull() & (F.instr(s, "X") > 0) & after.rlike("^[0-9]+$")
    return F.when(ok, after.try_cast("int"))


def parsed_lines(ledger: DataFrame, excluded_months=EXCLUDED_MONTHS) -> DataFrame:
    """Every ledger line with sale_date, length_cm and the first rejection reason (NULL if kept)."""
    df = ledger.withColumn("sale_date", parse_ledger_period("period")).withColumn("length_cm", size_length("size"))
    excluded = [F.lit(m).cast("date") for m in excluded_months]
    reason = (
        F.when(F.col("sale_date").isNull(), "bad_period")
        .when(month_start("sale_date").isin(excluded), "excluded_month")
        .when(F.col("length_cm").isNull(), "bad_size")
    )
    return df.withColumn("reason", reason)


def clean_lines(ledger: DataFrame, excluded_months=EXCLUDED_MONTHS) -> DataFrame:
    """Kept lines with month, unit type, quantity in pieces and cleaned collection (all columns kept)."""
    df = ledger.withColumn("sale_date", parse_ledger_period("period")).withColumn("length_cm", size_length("size"))
    # The lines without a reason in parsed_lines, by a test that reads each line's date only once; null is false.
    excluded = F.array(*map(F.lit, excluded_months)).cast("array<date>")
    df = df.where(~F.array_contains(excluded, month_start("sale_date")) & F.col("length_cm").isNotNull())
    metres = locale_number("metres")
    qty = F.coalesce(F.try_divide(metres, F.col("length_cm") * F.lit(0.01)), F.col("pieces"))
    return df.select(
        *[c for c in ledger.columns if c != "collection"],
        F.col("collection").alias("collection_raw"),
        clean_collection("collection").alias("collection"),
        "sale_date", month_start("sale_date").alias("month"), "length_cm",
        F.when(F.col("length_cm") > ROLL_THRESHOLD_CM, "roll").otherwise("piece").alias("unit_type"),
        qty.alias("quantity"),
    )


CLEAN_COLUMNS = ["line_no", "item", "design", "collection", "sale_date", "month", "length_cm", "unit_type", "quantity"]


def clean_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed and filtered ledger lines: sale date, month, length, unit type, collection, quantity."""
    return clean_lines(read_table(spark, base_dir, "sales_ledger")).select(*CLEAN_COLUMNS)


def rejected_lines(ledger: DataFrame) -> DataFrame:
    return parsed_lines(ledger).where(F.col("reason").isNotNull()).select(
        "line_no", "source_file", "period", "size", "reason"
    )


def ledger_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: ledger lines the cleaning drops, with the first reason that applies."""
    return rejected_lines(read_table(spark, base_dir, "sales_ledger"))


def write_clean_and_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean lines (partitioned by month) and the quarantine table side by side."""
    import os

    ledger = read_table(spark, base_dir, "sales_ledger")
    paths = {"clean": os.path.join(out_dir, "clean_lines"), "quarantine": os.path.join(out_dir, "rejected_lines")}
    clean_lines(ledger).select(*CLEAN_COLUMNS).write.mode("overwrite").partitionBy("month").parquet(paths["clean"])
    rejected_lines(ledger).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def collection_label_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw collection label with its cleaned name and how many lines carry it."""
    ledger = read_table(spark, base_dir, "sales_ledger").where(F.col("collection").isNotNull())
    labels = ledger.groupBy(F.col("collection").alias("collection_raw")).agg(F.count(F.lit(1)).alias("n_lines"))
    return labels.select("collection_raw", clean_collection("collection_raw").alias("collection_clean"), "n_lines")


# ---------------------------------------------------------------- price features
PRICED_COLUMNS = ["line_no", "item", "month", "quantity", "amount", "area_m2", "amount_usd", "cost"]


def with_amounts(clean: DataFrame) -> DataFrame:
    """``clean`` with revenue, area, USD revenue and cost as numbers instead of text."""
    numbers = {"amount": locale_number("amount")} | {c: plain_decimal(c) for c in ("area_m2", "amount_usd", "cost")}
    return clean.withColumns(numbers)


def _beside(df: DataFrame, stats: DataFrame, per: tuple[str, ...]) -> DataFrame:
    """``df`` with the statistics of its group, or with the only row of ``stats`` without groups."""
    return df.join(F.broadcast(stats), list(per), "left") if per else df.crossJoin(F.broadcast(stats))


def price_features(lines: DataFrame, bounds=PRICE_BOUNDS, stats_before: str | Column | None = None,
                   per: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, imputed area/USD/cost, clipped and min-max scaled price, cost ratio.

    ``lines`` are clean lines ``with_amounts``; they are read three times, so store them first.
    The two global statistics (column means, then price range) are one-row aggregates that are
    broadcast back to the lines. With ``stats_before`` (a month) both are taken from the lines of
    earlier months only, so later months cannot shape the features of training rows. ``per``
    names columns whose few values have statistics of their own.
    """
    in_stats = F.lit(True) if stats_before is None else F.col("month") < F.lit(stats_before).cast("date")
    df = lines.select(*PRICED_COLUMNS, *per)
    means = df.where(in_stats).groupBy(*per).agg(F.avg("area_m2").alias("m_area"), F.avg("amount_usd").alias("m_usd"), F.avg("cost").alias("m_cost"))
    df = _beside(df, means, per).select(
        *per, "line_no", "item", "month", "quantity", "amount",
        F.coalesce("area_m2", "m_area").alias("area_m2"),
        F.coalesce("amount_usd", "m_usd").alias("amount_usd"),
        F.coalesce("cost", "m_cost").alias("cost"),
    )
    # The quotient gets its own column so the clip's branches reference it instead of
    # repeating the division expression.
    df = df.withColumn("__q", signed_divide("amount", "area_m2")).withColumn("price", clip("__q", *bounds)).drop("__q")
    df = df.withColumn("cost_ratio", F.try_divide("cost", "amount_usd"))
    rng = df.where(in_stats).groupBy(*per).agg(F.min("price").alias("p_lo"), F.max("price").alias("p_hi"))
    df = _beside(df, rng, per).withColumn(
        "price_scaled",
        F.when(F.col("price").isNull(), F.lit(None).cast("double"))
        .when(F.col("p_hi") == F.col("p_lo"), F.lit(0.0))
        .otherwise((F.col("price") - F.col("p_lo")) / (F.col("p_hi") - F.col("p_lo"))),
    )
    return df.drop("p_lo", "p_hi")


def ledger_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept line: revenue, imputed area, USD and cost, clipped and scaled price, cost ratio."""
    lines = with_amounts(clean_lines(read_table(spark, base_dir, "sales_ledger"))).select(*PRICED_COLUMNS)
    f = price_features(materialize(lines, "priced-lines"))
    return f.select("line_no", "amount", "area_m2", "amount_usd", "cost", "price", "price_scaled", "cost_ratio")


# ---------------------------------------------------------------- monthly tables
def monthly_item_sales(clean: DataFrame) -> DataFrame:
    """(item, month) with kept lines: net and returned quantity, lines and parsed revenue."""
    amount = locale_number("amount")
    q = F.col("quantity")
    return clean.groupBy("item", "month").agg(
        F.coalesce(F.sum(q), F.lit(0.0)).alias("net_quantity"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0.0)).alias("returned_quantity"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"),
    )


def item_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per stock item for months with sales: net quantity, lines, returns, revenue."""
    return monthly_item_sales(clean_lines(read_table(spark, base_dir, "sales_ledger")))


def period_bounds(clean: DataFrame) -> DataFrame:
    """One row: first_month, last_month, next_month, n_months, n_observed_months."""
    b = clean.agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct("month").alias("n_observed_months"),
    )
    return b.select(
        "first_month", "last_month", F.add_months("last_month", 1).alias("next_month"),
        (F.months_between("last_month", "first_month").cast("int") + 1).alias("n_months"),
        "n_observed_months",
    )


def ledger_period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last month with a kept line, the month to forecast next, and month counts."""
    return period_bounds(clean_lines(read_table(spark, base_dir, "sales_ledger")))


def _last_known(col: str) -> F.Column:
    """Value on the month's last line (by line_no) where it is non-null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("line_no")))


def monthly_facts(clean: DataFrame) -> DataFrame:
    """Per (item, month) with kept lines: net target, line count and last known attributes.

    Materialised once, because the panel's spine (items, month range) and the panel itself
    both read it.
    """
    per = clean.groupBy("item", "month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("target"),
        F.count(F.lit(1)).alias("n_lines"),
        _last_known("collection").alias("collection"),
        _last_known("design").alias("design"),
        _last_known("size").alias("size"),
    )
    return materialize(per)


def panel_from_facts(per: DataFrame) -> DataFrame:
    """Dense panel from ``monthly_facts``: every item in every month of the global month range."""
    bounds = per.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = per.select("item").distinct().crossJoin(F.broadcast(bounds)).select(
        "item", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    panel = spine.join(per, ["item", "month"], "left")
    fwd = Window.partitionBy("item").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("item").orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    filled = [F.coalesce(F.last(c, True).over(fwd), F.first(c, True).over(bwd)).alias(c) for c in ("collection", "design", "size")]
    return panel.select(
        "item", "month", *filled,
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("target") > 0, F.col("target")).alias("quantity"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def month_panel(clean: DataFrame) -> DataFrame:
    """Dense item x month panel: target, quantity, attributes carried across months, n_lines."""
    return panel_from_facts(monthly_facts(clean))


def panel_bounds(panel: DataFrame) -> DataFrame:
    """period_bounds computed from a panel (same values, without re-reading the lines)."""
    b = panel.agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct(F.when(F.col("n_lines") > 0, F.col("month"))).alias("n_observed_months"),
    )
    return b.select(
        "first_month", "last_month", F.add_months("last_month", 1).alias("next_month"),
        (F.months_between("last_month", "first_month").cast("int") + 1).alias("n_months"),
        "n_observed_months",
    )


def item_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense item-by-month panel with net and positive sales and carried attributes."""
    return month_panel(clean_lines(read_table(spark, base_dir, "sales_ledger")))


# ---------------------------------------------------------------- panel features
def recent_months_matrix(panel: DataFrame, bounds: DataFrame, newest: str | Column = "last_month") -> DataFrame:
    """Per design: positive sales in the three months before the newest, and their mean / 3."""
    p = panel.where(F.col("design").isNotNull()).crossJoin(F.broadcast(bounds.select("first_month", "last_month")))
    q = F.coalesce(F.col("quantity"), F.lit(0.0))
    cols = []
    for k in (1, 2, 3):
        mk = F.add_months(newest, -k)
        cols.append(F.coalesce(F.sum(F.when((F.col("month") == mk) & (mk >= F.col("first_month")), q)), F.lit(0.0)).alias(f"qty_m{k}"))
    m = p.groupBy("design").agg(*cols)
    return m.withColumn("design_mean", (F.col("qty_m1") + F.col("qty_m2") + F.col("qty_m3")) / 3.0)


def design_recent_months_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Design x month matrix of positive sales for the three months before the newest, with the mean."""
    panel = materialize(item_month_panel(spark, base_dir))
    return recent_months_matrix(panel, panel_bounds(panel))


def trailing_collection_mean(panel: DataFrame, n: int = 3) -> DataFrame:
    """Per (collection, month): positive total and the mean of up to n earlier present monthly totals."""
    p = panel.where(F.col("design").isNotNull() & F.col("collection").isNotNull())
    t = p.groupBy("collection", "month").agg(F.sum(F.coalesce("quantity", F.lit(0.0))).alias("month_total"))
    w = Window.partitionBy("collection").orderBy("month").rowsBetween(-n, -1)
    return t.withColumn("collection_mean", F.coalesce(F.avg("month_total").over(w), F.lit(0.0)))


def collection_trailing_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection and month: positive total and mean of up to three preceding monthly totals."""
    return trailing_collection_mean(item_month_panel(spark, base_dir))


def _month_index(c: str = "month") -> F.Column:
    return F.year(c) * 12 + F.month(c)


def _months_earlier(total: F.Column, key: str, k: int) -> F.Column:
    """``total`` of the same ``key`` exactly ``k`` calendar months before the row's month, else 0."""
    w = Window.partitionBy(key).orderBy(_month_index()).rangeBetween(-k, -k)
    return F.coalesce(F.sum(total).over(w), F.lit(0.0))


def with_lags(panel: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """``panel``'s rows with a design, and design and item positive sales k calendar months earlier."""
    sold = F.coalesce("quantity", F.lit(0.0))
    p = panel.where(F.col("design").isNotNull())
    d = p.groupBy("design", "month").agg(F.sum(sold).alias("sold"))
    d = d.select("design", "month", *[_months_earlier(F.col("sold"), "design", k).alias(f"design_lag{k}") for k in lags])
    return p.select("*", *[_months_earlier(sold, "item", k).alias(f"item_lag{k}") for k in lags]).join(d, ["design", "month"])


def calendar_lags(panel: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Per panel row with a design: design and item positive sales exactly k calendar months earlier."""
    return with_lags(panel, lags).select(
        "item", "month", "design", *[f"design_lag{k}" for k in lags], *[f"item_lag{k}" for k in lags]
    )


def item_calendar_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel row: design and item positive sales one, two and three calendar months earlier."""
    return calendar_lags(item_month_panel(spark, base_dir))


def item_season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's net sales per season bucket across all panel months."""
    p = item_month_panel(spark, base_dir).withColumn("season", season_of(F.month("month")))
    return p.groupBy("item", "season").agg(
        F.sum("target").alias("season_total"),
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("target") > 0).alias("positive_months"),
    )


def item_row_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and month with sales: net quantity 1, 2 and 3 sales-months earlier, by position."""
    m = item_monthly_sales(spark, base_dir)
    w = Window.partitionBy("item").orderBy("month")
    return m.select("item", "month", "net_quantity",
                    *[F.lag("net_quantity", k, 0.0).over(w).alias(f"lag{k}") for k in (1, 2, 3)])


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the panel target and its lag features."""
    panel = materialize(item_month_panel(spark, base_dir))
    return correlation_matrix(with_lags(panel), ["target", "item_lag1", "item_lag2", "item_lag3", "design_lag1", "design_lag2", "design_lag3"])


def series_inventory(panel: DataFrame, cutoff: str = CUTOFF_MONTH) -> DataFrame:
    p = panel.where(F.col("design").isNotNull() & F.col("size").isNotNull())
    train = F.col("month") < F.lit(cutoff).cast("date")
    return p.groupBy(*SERIES).agg(
        F.count_distinct("item").alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(train).alias("train_rows"),
        F.count_if(~train).alias("holdout_rows"),
        F.count_if(train & (F.col("target") > 0)).alias("positive_train_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ).withColumn("unit_type", unit_type_of("size"))


def unit_type_of(size: str) -> F.Column:
    """'roll' when the length part of the size exceeds the roll threshold, else 'piece'."""
    return F.when(size_length(size) > ROLL_THRESHOLD_CM, "roll").otherwise("piece")


def forecast_series_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (size, design) series: items, unit type, training and holdout rows, positive months."""
    return series_inventory(item_month_panel(spark, base_dir)).select(
        "size", "design", "n_items", "n_rows", "train_rows", "holdout_rows", "positive_train_rows",
        "unit_type", "first_month", "last_month",
    )


def random_split(df: DataFrame, keys: list[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """'train' / 'test' from a seeded hash of the row's keys: independent of order and partitioning."""
    h = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("split", F.when(h < int(test_fraction * 1_000_000), "test").otherwise("train"))


def panel_random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 train/test assignment of item-month panel rows."""
    return random_split(item_month_panel(spark, base_dir).select("item", "month"), ["item", "month"])


# ---------------------------------------------------------------- audits and reports
def ledger_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ledger lines identical in every column except the line number."""
    ledger = read_table(spark, base_dir, "sales_ledger")
    cols = [c for c in ledger.columns if c != "line_no"]
    g = repeated_groups(ledger, cols, "line_no")
    return g.select(F.col("ids")[0].alias("first_line_no"), "n_copies", F.col("ids").alias("line_nos"),
                    "item", "period", "amount")


def ledger_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null, null and exact distinct counts per column of the raw ledger."""
    return profile_table(read_table(spark, base_dir, "sales_ledger"))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the raw ledger with HyperLogLog distinct-count estimates."""
    return profile_table(read_table(spark, base_dir, "sales_ledger"), approx=True, rsd=0.02)


def returns_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sold and returned quantities per cleaned collection, with the return rate."""
    c = clean_lines(read_table(spark, base_dir, "sales_ledger")).where(
        F.col("collection").isNotNull() & F.col("quantity").isNotNull()
    )
    q = F.col("quantity")
    r = c.groupBy("collection", F.year("sale_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0)).alias("sold_quantity"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0.0)).alias("returned_quantity"),
    )
    return r.withColumn("return_rate", F.try_divide("returned_quantity", "sold_quantity"))


def ledger_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly quantity and revenue with change on the previous month, seasonal index and peaks."""
    c = clean_lines(read_table(spark, base_dir, "sales_ledger"))
    per = c.groupBy("month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.sum(locale_number("amount")), F.lit(0.0)).alias("revenue"),
    )
    dense = densify(materialize(per, "monthly-sales"), {"quantity": 0.0, "revenue": 0.0})
    return trend_table(dense, "revenue").select("month", "quantity", "revenue", "change_pct", "seasonal_index", "is_peak")


# ---------------------------------------------------------------- the feature panel
PANEL_LINE_COLUMNS = ["line_no", "item", "design", "size", "collection", "month", "quantity",
                      "amount", "area_m2", "amount_usd", "cost"]


def feature_inputs(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, panel): the kept lines' needed columns parsed once, and the dense panel, both
    materialised so the feature branches read them instead of re-parsing the ledger."""
    lines = materialize(with_amounts(clean_lines(ledger)).select(*PANEL_LINE_COLUMNS))
    return lines, materialize(month_panel(lines))


def feature_panel(ledger: DataFrame, inputs: tuple[DataFrame, DataFrame] | None = None,
                  stats_before: str | Column | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Raw ledger to the dense item-month panel with target and the fifteen model features.

    Monthly price and cost ratio are sums of the lines' scaled price and cost ratio in months
    with positive sales, else 0. Rows need a design and a size (a forecast series). Every
    feature is joined onto the materialised panel of ``feature_inputs``. ``stats_before``
    restricts the price statistics (see ``price_features``) and the design's mean to earlier months;
    it may be a column of both inputs, then named in ``per``, which is kept.
    """
    clean, panel = inputs or feature_inputs(ledger)
    bounds = panel_bounds(panel)
    prices = price_features(clean, stats_before=stats_before, per=per).groupBy("item", "month").agg(
        F.sum("price_scaled").alias("price_sum"), F.sum("cost_ratio").alias("cost_sum")
    )
    newest = "last_month" if stats_before is None else F.lit(stats_before).cast("date")
    recent = recent_months_matrix(panel, bounds, newest).select("design", "design_mean")
    trailing = trailing_collection_mean(panel).select("collection", "month", "collection_mean")
    p = with_lags(panel).where(F.col("size").isNotNull()).join(prices, ["item", "month"], "left")
    p = p.join(recent, "design", "left").join(trailing, ["collection", "month"], "left")
    active = F.col("target") > 0
    season = season_of(F.month("month"))
    return p.select(
        *per, "item", "collection", "design", "size", "month", "target",
        F.year("month").cast("double").alias("year"),
        F.month("month").cast("double").alias("month_no"),
        F.when(active, F.coalesce("cost_sum", F.lit(0.0))).otherwise(0.0).alias("cost_ratio"),
        F.when(active, F.coalesce("price_sum", F.lit(0.0))).otherwise(0.0).alias("price"),
        *[(season == s).cast("double").alias(f"season_{s}") for s in ("high", "low", "mid")],
        F.coalesce("design_mean", F.lit(0.0)).alias("design_mean"),
        F.coalesce("collection_mean", F.lit(0.0)).alias("collection_mean"),
        *[f"design_lag{k}" for k in (1, 2, 3)], *[f"item_lag{k}" for k in (1, 2, 3)],
    )


def sales_feature_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feature job: raw ledger to the panel with target and fifteen features."""
    return feature_panel(read_table(spark, base_dir, "sales_ledger"))


def write_feature_panel(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the feature panel for model fitting, partitioned by month."""
    sales_feature_panel(spark, base_dir).write.mode("overwrite").partitionBy("month").parquet(out_path)
    return out_path


def next_month_rows(features: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per series, its last row by (month, item) with year and month_no moved to the next month."""
    cols = [c for c in features.columns if c not in SERIES]
    last = features.groupBy(*SERIES).agg(
        F.max_by(F.struct(*cols), F.struct("month", "item")).alias("r")
    ).select(*SERIES, "r.*")
    nxt = bounds.select("next_month")
    last = last.crossJoin(F.broadcast(nxt))
    return last.withColumn("year", F.year("next_month").cast("double")).withColumn(
        "month_no", F.month("next_month").cast("double")
    ).withColumnRenamed("month", "source_month")


def next_month_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (size, design) series, the feature row used to forecast the month after the last month."""
    ledger = read_table(spark, base_dir, "sales_ledger")
    inputs = feature_inputs(ledger)
    rows = next_month_rows(feature_panel(ledger, inputs), panel_bounds(inputs[1]))
    return rows.select(*SERIES, "item", "collection", "source_month", "next_month", "target", *FEATURES)


def standardize_by_group(df: DataFrame, keys: list[str], cols: list[str], is_train: F.Column) -> DataFrame:
    """Z-score ``cols`` with each group's training-row mean and population deviation (0 -> 1)."""
    w = Window.partitionBy(*keys)
    out = df
    for c in cols:
        mu = F.avg(F.when(is_train, F.col(c))).over(w)
        sd = F.stddev_pop(F.when(is_train, F.col(c))).over(w)
        out = out.withColumn(c, (F.col(c) - mu) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return out


def series_standardized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel features z-scored per (size, design) series with its own training-month statistics."""
    f = sales_feature_panel(spark, base_dir)
    return standardize_by_group(f, SERIES, FEATURES, F.col("month") < F.lit(CUTOFF_MONTH).cast("date"))


# ---------------------------------------------------------------- report workbooks
#: Positions of the ledger's columns in a sales report, which has its header on the fourth row.
REPORT_COLUMNS = {
    "period": 0, "item": 1, "collection": 3, "design": 5, "size": 6, "pieces": 7, "metres": 8, "area_m2": 9,
    "amount": 11, "amount_usd": 15, "cost": 16,
}


def sales_workbook_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines read from the report workbooks, each with the number of equal lines in the ledger."""
    lines = stored_workbooks(read_table(spark, base_dir, "sales_workbooks"), REPORT_COLUMNS, header_row=3)
    lines = lines.withColumn("pieces", F.col("pieces").try_cast("double"))
    names = list(REPORT_COLUMNS)
    ledger = read_table(spark, base_dir, "sales_ledger").select(*(F.col(c) if c == "pieces" else F.nullif(F.col(c), F.lit("")).alias(c) for c in names))
    known = ledger.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).alias("k")
    same = reduce(lambda a, b: a & b, (F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in names))
    return lines.alias("l").join(known, same, "left").select("l.*", F.coalesce("n", F.lit(0)).alias("n_ledger_lines"))
