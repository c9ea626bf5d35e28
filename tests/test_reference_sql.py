"""Spark reports against the DuckDB statements that define them, on the sf0.01 tables."""

import os

import duckdb
import pytest

from kilim.plans import catalogue, ledger, orders, planning
from kilim.plans.reference_sql import QUERIES
from tests.conftest import assert_same_rows

JOBS = {
    "customer_value_tiers": orders.customer_value_tiers,
    "ship_duration_summary": orders.ship_duration_summary,
    "order_weekday_profile": orders.order_weekday_profile,
    "geo_rollup": orders.geo_rollup,
    "category_breakdown": orders.category_breakdown,
    "sales_change_drivers": orders.sales_change_drivers,
    "program_tier_backlog": planning.program_tier_backlog,
    "program_fabric_area": planning.program_fabric_area,
    "snapshot_file_dates": planning.snapshot_file_dates,
    "catalogue_audit_summary": catalogue.catalogue_audit_summary,
    "loom_free_hours": planning.loom_free_hours,
    "order_duplicate_audit": orders.order_duplicate_audit,
    "order_column_profile": orders.order_column_profile,
    "loom_queue_audit": planning.loom_queue_audit,
    "ledger_column_profile": ledger.ledger_column_profile,
    "program_snapshot_changes": planning.program_snapshot_changes,
    "loom_program_audit": planning.loom_program_audit,
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("store_orders", "loom_programs", "loom_queue", "sales_ledger", "catalogue_exports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, duck, name):
    want = duck.execute(QUERIES[name]).fetchall()
    got = JOBS[name](spark, sf001)
    assert_same_rows(got, want)
