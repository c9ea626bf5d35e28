"""The rolling backtest equals one without look-ahead on a ledger that ends with the cutoff month."""

import pytest
from pyspark.sql import functions as F

from kilim.functions.dates import parse_ledger_period
from kilim.plans.backtest import backtest_forecasts, backtest_scores
from kilim.sources.tables import read_table


@pytest.fixture(scope="module")
def backtest(spark, sf0001):
    ledger = read_table(spark, sf0001, "sales_ledger")
    forecasts, panel = backtest_forecasts(ledger, n_cutoffs=3, n_trees=5)
    return ledger, forecasts, {str(r.cutoff_month): r for r in backtest_scores(forecasts, panel).collect()}


def test_sales_of_a_month_change_no_forecast_for_it_and_short_series_are_skipped(spark, backtest):
    ledger, forecasts, _ = backtest
    last = parse_ledger_period("period") >= "2024-12-01"
    other = ledger.withColumns({"pieces": F.when(last, F.col("pieces") * 3 + 1).otherwise(F.col("pieces")), "amount": F.when(last, F.lit("5")).otherwise(F.col("amount"))})
    again, panel = backtest_forecasts(other, n_cutoffs=1, short=60, n_trees=5)
    known = {tuple(r[:2]): r.forecast_raw for r in forecasts.where(F.startswith("design", F.lit("2024-12-01"))).collect()}
    got = {tuple(r[:2]): r.forecast_raw for r in again.collect()}
    assert got and got == pytest.approx({k: known[k] for k in got})
    [row] = backtest_scores(again, panel).collect()
    assert row.n_series == len(got) and row.n_short == len(known) - len(got) > 0


def test_an_empty_ledger_has_no_scores(spark, backtest):
    assert backtest_scores(*backtest_forecasts(backtest[0].limit(0))).count() == 0
