"""Ledger cleaning and the monthly panel on a hand-worked item, plus whole-table laws."""

import pytest
from pyspark.sql import functions as F

from kilim.plans.ledger import (calendar_lags, clean_lines, month_panel, parsed_lines, period_bounds, recent_months_matrix,
                                trailing_collection_mean)
from kilim.sources.tables import SALES_LEDGER, read_table


def ledger_frame(spark, lines):
    """lines: (period, pieces). One made-up item, design, collection and size."""
    rows = [(i + 1, "made_up.xlsx", p, "LUNA AB1 200X300", None, "LUNA_K", None, "AB1", "200X300", q, None, "6",
             "1 000,00", "10", "5", None) for i, (p, q) in enumerate(lines)]
    return spark.createDataFrame(rows, SALES_LEDGER)


@pytest.fixture(scope="module")
def golden(spark):
    ledger = ledger_frame(spark, [("05.08.2024", 10.0), ("03.10.2024", 12.0), ("2024-10-09 00:00:00", 18.0),
                                  ("01.11.2024", -4.0), ("02.12.2024", 8.0), ("03.01.2025", 5.0), ("n/a", 1.0)])
    clean = clean_lines(ledger)
    return clean, month_panel(clean)


def test_golden_panel(golden):
    clean, panel = golden
    rows = panel.orderBy("month").collect()
    assert [r.target for r in rows] == [10.0, 0.0, 30.0, -4.0, 8.0]
    assert [r.quantity for r in rows] == [10.0, None, 30.0, None, 8.0]
    assert {r.collection for r in rows} == {"LUNA"}
    b = period_bounds(clean).collect()[0]
    assert (str(b.first_month), str(b.last_month), str(b.next_month), b.n_months) == ("2024-08-01", "2024-12-01", "2025-01-01", 5)


def test_golden_lags_and_means(golden):
    _, panel = golden
    lags = calendar_lags(panel).orderBy("month").collect()
    assert [r.item_lag1 for r in lags] == [0, 10, 0, 30, 0]
    assert [r.item_lag2 for r in lags] == [0, 0, 10, 0, 30]
    assert [r.design_lag3 for r in lags] == [0, 0, 0, 10, 0]
    means = [r.collection_mean for r in trailing_collection_mean(panel).orderBy("month").collect()]
    assert means == pytest.approx([0, 10, 5, 40 / 3, 10])
    clean, _ = golden
    m = recent_months_matrix(panel, period_bounds(clean)).collect()[0]
    assert m.design_mean == 10.0


def test_every_line_kept_or_rejected(spark, sf001):
    ledger = read_table(spark, sf001, "sales_ledger")
    p = parsed_lines(ledger)
    kept = p.where(F.col("reason").isNull()).count()
    assert kept == clean_lines(ledger).count()
    assert kept + p.where(F.col("reason").isNotNull()).count() == ledger.count()


def test_panel_is_items_times_months(spark, sf001):
    clean = clean_lines(read_table(spark, sf001, "sales_ledger"))
    panel = month_panel(clean)
    n_items = clean.select("item").distinct().count()
    n_months = period_bounds(clean).collect()[0].n_months
    assert panel.count() == n_items * n_months
    assert panel.select("item", "month").distinct().count() == panel.count()


def test_clean_lines_are_those_without_a_reason_and_read_each_date_once(spark):
    periods = ["2024-02-29 00:00:00", " 2024-03-01 10:00:00 ", "05.03.2024", "5.3.2024", "2023-02-29 00:00:00", "2025-01-07 00:00:00", "07.01.2025", "", None]
    rows = [(i, p, s) for i, (p, s) in enumerate((p, s) for p in periods for s in ("80X150", "80", None))]
    ledger = spark.createDataFrame(rows, "line_no long, period string, size string")
    for c, kind in (("collection", "string"), ("metres", "string"), ("pieces", "double")):
        ledger = ledger.withColumn(c, F.lit(None).cast(kind))
    for excluded in (("2025-01-01",), ()):
        kept = clean_lines(ledger, excluded)
        known = parsed_lines(ledger, excluded).where("reason is null")
        assert sorted(r.line_no for r in kept.collect()) == sorted(r.line_no for r in known.collect()) != []
    plan = clean_lines(spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in ("period", "size", "collection", "metres", "pieces")]))
    tests = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert sum(line.count("gettimestamp(") for line in tests) <= 2  # one for each format
