"""Web-store order extract: enrichment, customer value tiers and dashboard tables.

The enrichment drops lines without a postal code, reads the day-first dates, adds ship days and
calendar parts, and tiers customers Low / Mid / High by their total sales, with tier edges at the
1/3 and 2/3 quantiles of the customer totals taken over order lines (so frequent customers weigh
more). Dashboard tables (trend, map roll-up, category donut, ship modes, weekdays) read the
enriched lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilim.functions.dates import month_name, month_start, parse_day_first_date, weekday_name, weekday_no
from kilim.functions.numbers import exact_sum, round2
from kilim.functions.text import trim_unicode
from kilim.operators.duplicates import key_multiplicity
from kilim.operators.fuzzy import normal_form, similar_pairs
from kilim.operators.profile import profile_table
from kilim.operators.trend import densify, trend_table
from kilim.operators.quantiles import approx_quantiles, assign_tiers, weighted_quantiles
from kilim.session import materialize
from kilim.sources.sinks import read_csv, write_csv
from kilim.sources.tables import STORE_ORDERS, read_table

TIER_LABELS = ("Low", "Mid", "High")
TIER_PROBS = [1.0 / 3.0, 2.0 / 3.0]

ENRICHED_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "ship_days", "order_year",
    "order_month", "order_weekday", "customer_total", "customer_value",
]


def order_extract(spark: SparkSession, path: str) -> DataFrame:
    """The order extract from a folder of CSV files, with typed columns; dates and postal codes stay text."""
    return read_csv(spark, path, STORE_ORDERS)


def kept_lines(orders: DataFrame) -> DataFrame:
    """Order lines with a postal code (blank text is kept), dates parsed, calendar parts added."""
    df = orders.where(F.col("postal_code").isNotNull())
    df = df.withColumn("order_date", parse_day_first_date("order_date")).withColumn(
        "ship_date", parse_day_first_date("ship_date")
    )
    return df.select(
        *[c for c in orders.columns],
        F.datediff("ship_date", "order_date").cast("int").alias("ship_days"),
        F.year("order_date").cast("int").alias("order_year"),
        month_name("order_date").alias("order_month"),
        weekday_name("order_date").alias("order_weekday"),
    )


def customer_totals(kept: DataFrame) -> DataFrame:
    """Exact total sales and line count per customer (partial aggregation before the shuffle)."""
    return kept.groupBy("customer_id").agg(
        exact_sum("sales").alias("customer_total"), F.count(F.lit(1)).alias("n_rows")
    )


def tier_customers(totals: DataFrame, approx_rows: DataFrame | None = None) -> DataFrame:
    """customer_id, customer_total, customer_value from row-weighted tier edges.

    Exact edges by default; pass the kept lines with their customer_total as ``approx_rows`` to
    take the edges from an approximate quantile sketch instead.
    """
    if approx_rows is None:
        edges = weighted_quantiles(totals, "customer_total", "n_rows", TIER_PROBS)
    else:
        edges = approx_quantiles(approx_rows, "customer_total", TIER_PROBS)
    return assign_tiers(totals.select("customer_id", "customer_total"), "customer_total", edges,
                        TIER_LABELS, out="customer_value")


def enrich(orders: DataFrame) -> DataFrame:
    """The enriched extract: one row per kept input line, repeated lines included."""
    kept = kept_lines(orders)
    # Customer totals feed the quantile edges (several passes) and the tier join: stage them once.
    tiers = tier_customers(materialize(customer_totals(kept), "customer_totals"))
    return kept.join(tiers, "customer_id").select(*ENRICHED_COLUMNS)


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched order lines with ship days, calendar parts and customer value tier."""
    return enrich(read_table(spark, base_dir, "store_orders"))


def run_order_enrichment(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """The whole job: profile the raw extract, enrich it and write it as CSV with a header.

    Returns the profile rows and the number of lines written.
    """
    import os

    orders = read_table(spark, base_dir, "store_orders")
    profile = profile_table(orders).collect()  # one row per column: bounded by the schema
    enriched = enrich(orders)
    write_csv(enriched, os.path.join(out_dir, "enriched_orders"))
    written = spark.read.option("header", True).csv(os.path.join(out_dir, "enriched_orders")).count()
    return {"profile": profile, "rows": written}


def customer_value_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per customer tier: customers, lines, sales, total range, mean ship days."""
    e = enrich_orders(spark, base_dir)
    return e.groupBy("customer_value").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum("sales").alias("total_sales"),
        F.min("customer_total").alias("min_customer_total"),
        F.max("customer_total").alias("max_customer_total"),
        F.avg("ship_days").alias("avg_ship_days"),
    )


def order_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null, null and exact distinct counts of every column of the raw extract."""
    return profile_table(read_table(spark, base_dir, "store_orders"))


def sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly order sales with change on the previous month, seasonal index and yearly peaks."""
    e = enrich_orders(spark, base_dir).withColumn("month", month_start("order_date"))
    per_month = e.groupBy("month").agg(
        exact_sum("sales").alias("sales"), F.count_distinct("order_id").alias("n_orders")
    )
    dense = densify(materialize(per_month, "monthly-sales"), {"sales": 0.0, "n_orders": 0})
    return trend_table(dense, "sales").select("month", "sales", "n_orders", "change_pct", "seasonal_index", "is_peak")


def geo_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers and sales per (region, state), per region and in total."""
    e = enrich_orders(spark, base_dir)
    r = e.rollup("region", "state").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        exact_sum("sales").alias("sales"),
    )
    level = F.when(F.col("gid") == 0, "state").when(F.col("gid") == 1, "region").otherwise("total")
    return r.select(level.alias("level"), "region", "state", "n_orders", "n_customers", "sales")


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per (category, sub-category) with shares of the total and leaders per category."""
    e = enrich_orders(spark, base_dir)
    sub = e.groupBy("category", "sub_category").agg(F.sum(F.col("sales").cast("decimal(38,2)")).alias("s"))
    total = F.sum("s").over(Window.partitionBy(F.lit(1)))
    cat = F.sum("s").over(Window.partitionBy("category"))
    ranked = sub.select(
        "category", "sub_category", F.col("s").cast("double").alias("sales"),
        round2(F.lit(100.0) * F.col("s").cast("double") / total.cast("double")).alias("share_pct"),
        cat.cast("double").alias("category_sales"),
        round2(F.lit(100.0) * cat.cast("double") / total.cast("double")).alias("category_share_pct"),
        F.rank().over(Window.partitionBy("category").orderBy(F.desc("s"))).cast("int").alias("rank_in_category"),
    )
    return ranked.withColumn("is_leader", F.col("rank_in_category") == 1)


def change_drivers(kept: DataFrame) -> DataFrame:
    """Each year's change in sales at every level of region, segment and category, split by cause.

    The volume effect is what the change in units would have brought at last year's price per unit;
    the price effect is the rest. Only years whose previous year has lines are compared.
    """
    groups = ["region", "segment", "category"]
    sums = kept.where(F.col("order_year").isNotNull()).groupBy("order_year", *groups).agg(
        F.sum(F.col("sales").cast("decimal(38,2)")).alias("sales"), F.sum("quantity").alias("quantity"))
    sums = materialize(sums, "yearly-sales")  # read as this year's sums and as the next year's previous ones
    none = F.lit(0)
    now = sums.select("order_year", *groups, "sales", "quantity", none.alias("prev_sales"), none.alias("prev_quantity"))
    before = sums.select((F.col("order_year") + 1).alias("order_year"), *groups, none.alias("sales"), none.alias("quantity"),
                         F.col("sales").alias("prev_sales"), F.col("quantity").alias("prev_quantity"))
    years = sums.select("order_year").distinct()
    compared = F.broadcast(years.intersect(years.select((F.col("order_year") + 1).alias("order_year"))))
    both = now.unionByName(before).join(compared, "order_year")
    level = F.concat_ws("+", *[F.when(F.grouping(g) == 0, g) for g in groups])
    measures = ["sales", "prev_sales", "quantity", "prev_quantity"]
    cube = both.cube("order_year", *groups).agg(
        F.grouping("order_year").alias("all_years"), level.alias("level"), *[F.coalesce(F.sum(m), none).alias(m) for m in measures])
    cube = cube.where("all_years = 0").withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
    change = F.col("sales") - F.col("prev_sales")
    total = F.max(F.when(F.col("level") == "total", change)).over(Window.partitionBy("order_year"))
    cube = cube.select("order_year", "level", *groups, F.col("sales").cast("double"), F.col("prev_sales").cast("double"),
                       F.col("quantity").cast("bigint"), F.col("prev_quantity").cast("bigint"),
                       change.cast("double").alias("change"), total.cast("double").alias("total"))
    volume = F.try_divide((F.col("quantity") - F.col("prev_quantity")) * F.col("prev_sales"), "prev_quantity")
    return cube.withColumn("volume_effect", volume).select(
        "order_year", "level", *groups, *measures, "change", "volume_effect",
        (F.col("change") - F.col("volume_effect")).alias("price_effect"),
        F.try_divide(F.lit(100.0) * F.col("change"), "total").alias("change_share_pct"),
    )


def sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each year's order sales changed: by region, segment and category, and by volume and price."""
    return change_drivers(kept_lines(read_table(spark, base_dir, "store_orders")))


def ship_duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ship mode: rows, mean, least and greatest ship days and the share shipped early."""
    e = enrich_orders(spark, base_dir).where(F.col("ship_days").isNotNull())
    return e.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("ship_days").alias("avg_ship_days"),
        F.min("ship_days").alias("min_ship_days"),
        F.max("ship_days").alias("max_ship_days"),
        (F.lit(100.0) * F.count_if(F.col("ship_days") < 0) / F.count(F.lit(1))).alias("negative_pct"),
    )


def order_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and sales per weekday of the order date with each weekday's share of sales."""
    e = enrich_orders(spark, base_dir)
    days = e.groupBy("order_weekday").agg(
        F.min(weekday_no("order_date")).cast("int").alias("weekday_no"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum(F.col("sales").cast("decimal(38,2)")).alias("s"),
    )
    total = F.sum("s").over(Window.partitionBy(F.lit(1)))
    return days.select(
        "order_weekday", "weekday_no", "n_orders", F.col("s").cast("double").alias("sales"),
        (F.lit(100.0) * F.col("s").cast("double") / total.cast("double")).alias("share_pct"),
    )


def approx_customer_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer tiers with edges from an approximate, row-weighted quantile sketch."""
    kept = kept_lines(read_table(spark, base_dir, "store_orders"))
    totals = customer_totals(kept)
    rows = kept.select("customer_id").join(totals, "customer_id")
    return tier_customers(totals, approx_rows=rows).select("customer_id", "customer_total", "customer_value")


def order_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row_id occurring more than once: copies, whether identical, and its order id."""
    orders = read_table(spark, base_dir, "store_orders")
    dups = key_multiplicity(orders, "row_id")
    whole = F.struct(*[F.col(c) for c in orders.columns])
    return dups.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        (F.count_distinct(whole) == 1).alias("identical"),
        F.min("order_id").alias("order_id"),
    )


def clean_extract(orders: DataFrame) -> DataFrame:
    """Trim every text column (no-break spaces too) and collapse rows that are then equal."""
    trimmed = orders.select(
        *[trim_unicode(c).alias(c) if t == "string" else F.col(c) for c, t in orders.dtypes]
    )
    return trimmed.dropDuplicates()


def order_clean_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited copy of the extract: text trimmed, exact repeated rows removed."""
    return clean_extract(read_table(spark, base_dir, "store_orders"))


def write_clean_extract(spark: SparkSession, base_dir: str, out_path: str) -> dict:
    """Write the audited extract as its own table and report how many rows were removed."""
    orders = read_table(spark, base_dir, "store_orders")
    clean_extract(orders).write.mode("overwrite").parquet(out_path)
    before = orders.count()
    after = spark.read.parquet(out_path).count()
    return {"rows_in": before, "rows_out": after, "removed": before - after}


def order_fuzzy_customers(spark: SparkSession, base_dir: str, min_score: int = 90) -> DataFrame:
    """Pairs of customer ids whose names are equal or nearly equal: likely duplicate registrations."""
    orders = read_table(spark, base_dir, "store_orders")
    names = orders.groupBy("customer_id").agg(F.min("customer_name").alias("name")).where(F.col("name").isNotNull())
    normed = names.withColumn("norm", normal_form("name"))
    pairs = similar_pairs(normed, "customer_id", "norm", min_score)
    a = names.select(F.col("customer_id").alias("id_a"), F.col("name").alias("name_a"))
    b = names.select(F.col("customer_id").alias("id_b"), F.col("name").alias("name_b"))
    return pairs.join(a, "id_a").join(b, "id_b").select("id_a", "id_b", "name_a", "name_b", "distance", "score")
