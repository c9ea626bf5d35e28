"""The writing jobs: partitioned outputs, reruns that replace instead of append, round trips."""

import tempfile

from kilim.plans import catalogue, ledger, orders, planning
from kilim.sources.tables import STORE_ORDERS, read_table
from tests.conftest import assert_same_rows


def test_planning_job_rerun_replaces_partitions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="plan-job-")
    paths = planning.run_production_planning(spark, sf0001, out)
    first = spark.read.parquet(paths["plan"]).count()
    planning.run_production_planning(spark, sf0001, out)
    assert spark.read.parquet(paths["plan"]).count() == first
    got = spark.read.parquet(paths["plan"]).select("source_file", "machine", "free_hours", "allocated_hours", "n_programs")
    want = planning.plan_production(spark, sf0001).select("source_file", "machine", "free_hours", "allocated_hours", "n_programs")
    assert_same_rows(got, want)
    kpi = spark.read.parquet(paths["loom_area_kpi"]).select("source_file", "machine", "gross_m2", "fabric_m2", "fabric_pct")
    assert_same_rows(kpi, planning.loom_area_kpi(spark, sf0001).select("source_file", "machine", "gross_m2", "fabric_m2", "fabric_pct"))


def test_order_enrichment_job_writes_csv_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="orders-job-")
    result = orders.run_order_enrichment(spark, sf0001, out)
    assert len(result["profile"]) == len(STORE_ORDERS.fields)
    assert result["rows"] == orders.enrich_orders(spark, sf0001).count()
    back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/enriched_orders")
    assert back.columns == orders.ENRICHED_COLUMNS


def test_clean_extract_job_reports_removed_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="clean-job-")
    r = orders.write_clean_extract(spark, sf0001, f"{out}/clean")
    assert r["removed"] == r["rows_in"] - orders.order_clean_extract(spark, sf0001).count()
    assert r["rows_in"] == read_table(spark, sf0001, "store_orders").count()


def test_ledger_and_catalogue_writers(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledger-job-")
    paths = ledger.write_clean_and_quarantine(spark, sf0001, out)
    n = spark.read.parquet(paths["clean"]).count() + spark.read.parquet(paths["quarantine"]).count()
    assert n == read_table(spark, sf0001, "sales_ledger").count()
    cpath = catalogue.write_clean_catalogue(spark, sf0001, f"{out}/catalogue")
    assert spark.read.parquet(cpath).count() == catalogue.catalogue_clean(spark, sf0001).count()
