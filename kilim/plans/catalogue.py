"""Item catalogue exports: cleaning, data-quality audit, comparisons, item master and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilim.functions.numbers import locale_number
from kilim.functions.text import blank_to_null, collapse_spaces, trim_unicode
from kilim.operators.components import connected_components
from kilim.operators.fuzzy import normal_form, similar_pairs
from kilim.plans.ledger import clean_lines
from kilim.session import materialize, work_path
from kilim.sources.sinks import write_partitioned
from kilim.sources.tables import read_table

VALUE_COLUMNS = ["item_name", "collection", "design", "size", "colour", "unit", "list_price", "status"]
KNOWN_STATUS = ("active", "discontinued", "blocked")


def item_key(code) -> F.Column:
    """Normalised item key: code trimmed of white space (no-break spaces too), upper case."""
    return F.upper(trim_unicode(code))


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """One row per (export_file, item_key): trimmed text, best row of repeated keys, source count."""
    df = raw.select(
        "export_file", "export_date", item_key("item_code").alias("item_key"),
        collapse_spaces("item_name").alias("item_name"), "collection", "design", "size",
        blank_to_null("colour").alias("colour"), "unit", "list_price",
        F.lower(trim_unicode("status")).alias("status"), "updated_at",
    )
    key = Window.partitionBy("export_file", "item_key")
    order = key.orderBy(
        F.desc_nulls_last("updated_at"), F.desc_nulls_last("list_price"), F.asc_nulls_last("item_name"),
        *[F.asc_nulls_last(c) for c in ("collection", "design", "size", "colour", "unit", "status")],
    )
    df = df.withColumn("n_source_rows", F.count(F.lit(1)).over(key)).withColumn("__rn", F.row_number().over(order))
    return df.where(F.col("__rn") == 1).drop("__rn")


def catalogue_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed, de-duplicated catalogue: one row per export file and normalised item key."""
    return clean_catalogue(read_table(spark, base_dir, "catalogue_exports"))


def write_clean_catalogue(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the cleaned catalogue partitioned by export_date."""
    write_partitioned(catalogue_clean(spark, base_dir), out_path, "export_date")
    return out_path


def catalogue_audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts per catalogue export."""
    raw = read_table(spark, base_dir, "catalogue_exports").withColumn("item_key", item_key("item_code"))
    per_file = raw.groupBy("export_file").agg(
        F.min("export_date").alias("export_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_key").alias("n_keys"),
        F.count_if(F.col("list_price").isNull()).alias("null_prices"),
        F.count_if(blank_to_null("colour").isNull()).alias("blank_colours"),
        F.count_if(F.col("item_code") != F.col("item_key")).alias("untrimmed_codes"),
        F.count_if(~F.coalesce(F.col("status").isin(list(KNOWN_STATUS)), F.lit(False))).alias("bad_status"),
    )
    dup_keys = raw.groupBy("export_file", "item_key").count().groupBy("export_file").agg(
        F.count_if(F.col("count") >= 2).alias("duplicate_keys")
    )
    raw_cols = [c for c in raw.columns if c != "item_key"]
    distinct_rows = raw.select(*raw_cols).distinct().groupBy("export_file").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = per_file.join(dup_keys, "export_file").join(distinct_rows, "export_file")
    return out.select(
        "export_file", "export_date", "n_rows", "n_keys", "duplicate_keys",
        (F.col("n_rows") - F.col("n_distinct")).alias("repeated_rows"),
        "null_prices", "blank_colours", "untrimmed_codes", "bad_status",
    )


def _as_text(c: str, prefix: str) -> F.Column:
    """A compared value as text; prices with exactly two decimals."""
    col = F.col(prefix + c)
    if c == "list_price":
        return F.when(col.isNotNull(), F.format_string("%.2f", col))
    return col.cast("string")


def diff_against_baseline(clean: DataFrame, keys=("item_key",), columns=VALUE_COLUMNS) -> DataFrame:
    """Compare every export with the earliest one: added, removed, and changed (column, old, new).

    The baseline is the export with the least export_date. Values are compared null-safely and
    reported as text.
    """
    keys = list(keys)
    clean = materialize(clean, "catalogue")  # read by every comparison below
    first = clean.agg(F.min_by("export_file", "export_date").alias("b"))
    clean = clean.crossJoin(F.broadcast(first))
    base = clean.where(F.col("export_file") == F.col("b")).select(*keys, *[F.col(c).alias(f"old_{c}") for c in columns])
    other = clean.where(F.col("export_file") != F.col("b")).select("export_file", *keys, *[F.col(c).alias(f"new_{c}") for c in columns])

    both = other.join(base, keys, "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, "old_").alias("old_value"), _as_text(c, "new_").alias("new_value"),
                 F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")).alias("same"))
        for c in columns
    ])
    changed = both.select("export_file", *keys, F.explode(cells).alias("c")).where(~F.col("c.same")).select(
        "export_file", *keys, F.lit("changed").alias("change"), "c.column_name", "c.old_value", "c.new_value"
    )
    nulls = [F.lit(None).cast("string").alias(n) for n in ("column_name", "old_value", "new_value")]
    added = other.join(base, keys, "left_anti").select("export_file", *keys, F.lit("added").alias("change"), *nulls)
    # Removed: for each baseline key, the later exports that do not list it. The list of export
    # files is one broadcast row (bounded by the number of exports); presence is grouped per key.
    all_files = F.broadcast(other.agg(F.array_sort(F.collect_set("export_file")).alias("__all")))
    present = other.groupBy(*keys).agg(F.collect_set("export_file").alias("__in"))
    removed = base.select(*keys).join(present, keys, "left").crossJoin(all_files).select(
        *keys, F.explode(F.array_except("__all", F.coalesce("__in", F.array().cast("array<string>")))).alias("export_file")
    )
    removed = removed.select("export_file", *keys, F.lit("removed").alias("change"), *nulls)
    return changed.unionByName(added).unionByName(removed)


def catalogue_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items added, removed and changed field by field in every later export against the first."""
    return diff_against_baseline(catalogue_clean(spark, base_dir))


def catalogue_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every list-price change of every item between consecutive exports that list it."""
    c = catalogue_clean(spark, base_dir).where(F.col("list_price").isNotNull())
    w = Window.partitionBy("item_key").orderBy("export_date")
    c = c.withColumn("old_price", F.lag("list_price").over(w)).withColumn("prev_export_date", F.lag("export_date").over(w))
    c = c.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("list_price")))
    return c.select(
        "item_key", "export_date", "prev_export_date", "old_price", F.col("list_price").alias("new_price"),
        F.when(F.col("old_price") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * (F.col("list_price") - F.col("old_price")) / F.col("old_price")).alias("change_pct"),
    )


def current_master(clean: DataFrame) -> DataFrame:
    """Item master after all exports, computed in one pass (the batch form of the merge)."""
    files = clean.select("export_date").distinct()
    vals = [c for c in VALUE_COLUMNS + ["updated_at"]]
    m = clean.groupBy("item_key").agg(
        F.max_by(F.struct(*vals), "export_date").alias("v"),
        F.min("export_date").alias("first_seen"), F.max("export_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_exports"),
    ).select("item_key", "v.*", "first_seen", "last_seen", "n_exports")
    # Export dates as one sorted broadcast array (bounded by the number of exports): the first
    # date after last_seen is the soft-delete date.
    dates = F.broadcast(files.agg(F.array_sort(F.collect_list("export_date")).alias("__dates")))
    m = m.crossJoin(dates).withColumn("is_deleted", F.col("last_seen") < F.array_max("__dates"))
    m = m.withColumn("deleted_on", F.get(F.filter("__dates", lambda d: d > F.col("last_seen")), 0))
    return m.select("item_key", *vals, "first_seen", "last_seen", "n_exports", "is_deleted", "deleted_on")


def fuzzy_names(clean: DataFrame, min_score: int = 90) -> DataFrame:
    """Pairs of different items whose latest names are equal or nearly equal once normalised."""
    names = clean.groupBy("item_key").agg(F.max_by("item_name", "export_date").alias("name"))
    normed = names.withColumn("norm", normal_form("name"))
    pairs = similar_pairs(normed, "item_key", "norm", min_score)
    a = names.select(F.col("item_key").alias("id_a"), F.col("name").alias("name_a"))
    b = names.select(F.col("item_key").alias("id_b"), F.col("name").alias("name_b"))
    out = pairs.join(a, "id_a").join(b, "id_b")
    return out.select(F.col("id_a").alias("key_a"), F.col("id_b").alias("key_b"), "name_a", "name_b", "distance", "score")


def catalogue_fuzzy_names(spark: SparkSession, base_dir: str, min_score: int = 90) -> DataFrame:
    """Pairs of different items whose normalised names are equal or nearly equal."""
    return fuzzy_names(catalogue_clean(spark, base_dir), min_score)


def merged_items(clean: DataFrame) -> DataFrame:
    """Every item with the master item that stands for it and its likely duplicates.

    Two items belong together if their names are nearly equal and collection, design and size are
    equal; so do items linked through others. The least key of a group is its master.
    """
    clean = materialize(clean, "catalogue")
    kind = F.struct("collection", "design", "size")
    items = current_master(clean).select("item_key", "item_name", kind.alias("kind"))
    links = fuzzy_names(clean).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    for side in ("a", "b"):
        links = links.join(items.select(F.col("item_key").alias(side), F.col("kind").alias(f"kind_{side}")), side)
    groups = connected_components(links.where(F.col("kind_a").eqNullSafe(F.col("kind_b"))))
    items = items.join(groups.withColumnRenamed("node", "item_key"), "item_key", "left")
    return items.select("item_key", "item_name", F.coalesce("component", "item_key").alias("master_key"))


def write_master_items(merged: DataFrame, path: str) -> None:
    """Write the master items as a table: master_key, master_name and the number of items in the group."""
    own_name = F.max(F.when(F.col("item_key") == F.col("master_key"), F.col("item_name")))
    merged.groupBy("master_key").agg(own_name.alias("master_name"), F.count("*").alias("n_keys")).write.parquet(path)


def catalogue_merged_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogue item with the master item it is folded into, so that later jobs count it once."""
    merged = materialize(merged_items(catalogue_clean(spark, base_dir)), "merged-items")
    masters = work_path(spark, "master-items", unique=True)
    write_master_items(merged, masters)
    out = merged.join(spark.read.parquet(masters), "master_key")
    return out.select("item_key", "item_name", "master_key", "master_name", "n_keys")


def list_prices(clean: DataFrame) -> DataFrame:
    """The list price in force per normalised item name, from one export until the next that has it.

    Of several items with one name in one export date, the least key counts, then the least file.
    """
    priced = clean.where(F.col("list_price").isNotNull() & F.col("item_name").isNotNull()).withColumn("norm", normal_form("item_name"))
    row = F.struct("item_key", "export_file", "list_price", "unit")
    best = priced.groupBy("norm", "export_date").agg(F.min_by(row, F.struct("item_key", "export_file")).alias("r"))
    until = F.lead("export_date").over(Window.partitionBy("norm").orderBy("export_date"))
    return best.select("norm", "export_date", until.alias("until"), "r.item_key", "r.list_price", "r.unit")


def check_list_prices(ledger: DataFrame, clean: DataFrame) -> DataFrame:
    """Kept ledger lines since the first export beside the list price in force on the day of sale.

    Names are normalised once per item, not per line.
    """
    clean = materialize(clean, "catalogue")
    first = F.broadcast(clean.agg(F.min("export_date").alias("first")))
    lines = clean_lines(ledger).join(first, F.col("sale_date") >= F.col("first")).select(
        "line_no", "item", "sale_date", "pieces", locale_number("metres").alias("metres"), locale_number("amount").alias("amount"))
    items = ledger.select("item").distinct().withColumn("norm", normal_form("item"))
    listed = items.join(list_prices(clean), "norm").drop("norm").alias("p")
    in_force = (F.col("sale_date") >= F.col("export_date")) & (F.col("until").isNull() | (F.col("sale_date") < F.col("until")))
    out = lines.alias("l").join(listed, (F.col("l.item") == F.col("p.item")) & in_force, "left")
    sold = F.when(F.col("unit") == "m", F.col("metres")).when(F.col("unit") == "pcs", F.col("pieces"))
    out = out.withColumn("list_amount", F.col("list_price") * sold)
    return out.select("line_no", "l.item", "sale_date", "item_key", "export_date", "list_price", "amount", "list_amount",
                      F.try_divide("amount", "list_amount").alias("price_ratio"))


def ledger_list_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every ledger line was sold for against its list price: unplanned discounts, mistyped amounts."""
    return check_list_prices(read_table(spark, base_dir, "sales_ledger"), catalogue_clean(spark, base_dir))


def ledger_catalogue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item sold in the ledger checked against the latest catalogue export."""
    ledger = read_table(spark, base_dir, "sales_ledger")
    items = ledger.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max_by("period", "line_no").alias("last_period")
    ).withColumn("norm", normal_form("item"))
    c = catalogue_clean(spark, base_dir)
    latest = c.agg(F.max("export_date").alias("d"))
    cat = c.join(F.broadcast(latest), F.col("export_date") == F.col("d")).withColumn("norm", normal_form("item_name"))
    best = cat.groupBy("norm").agg(F.min_by(F.struct("item_key", "status"), "item_key").alias("m"))
    out = items.join(best, "norm", "left")
    return out.select(
        "item", "n_lines", "last_period", F.col("m").isNotNull().alias("in_catalogue"),
        F.col("m.item_key").alias("catalogue_key"), F.col("m.status").alias("catalogue_status"),
    )
