"""Ledger reports against independent pandas calculations on sf0.01."""

import os

import numpy as np
import pandas as pd
import pytest

from kilim.plans import ledger
from tests.test_ledger_pandas import locale, pandas_clean, pandas_panel


@pytest.fixture(scope="module")
def raw(sf001):
    lines = pd.read_parquet(os.path.join(sf001, "sales_ledger.parquet"))
    return lines.astype(object).where(lines.notna(), None)


@pytest.fixture(scope="module")
def clean(raw):
    lines = pandas_clean(raw).merge(raw[["line_no", "amount", "area_m2", "amount_usd", "cost"]], on="line_no")
    lines["quantity"] = lines.quantity.astype(float)
    for c in ("amount", "area_m2", "amount_usd", "cost"):
        lines[c] = lines[c].map(locale if c == "amount" else plain).astype(float)
    return lines


@pytest.fixture(scope="module")
def panel(clean):
    return pandas_panel(clean)


def plain(text):
    return None if text is None or "," in str(text) else locale(str(text))


def same(got, want, keys):
    """Both tables hold the same rows, whatever their order."""
    got = got.toPandas().sort_values(keys, ignore_index=True)
    want = want.sort_values(keys, ignore_index=True)[list(got.columns)]
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-6)


def index_of(months):
    return pd.to_datetime(months).dt.year * 12 + pd.to_datetime(months).dt.month


def test_price_features(spark, sf001, clean):
    want = clean[["line_no", "amount", "area_m2", "amount_usd", "cost"]].copy()
    for c in ("area_m2", "amount_usd", "cost"):
        want[c] = want[c].fillna(want[c].mean())
    low, high = ledger.PRICE_BOUNDS
    want["price"] = (want.amount / want.area_m2).clip(low, high)
    want["price_scaled"] = (want.price - want.price.min()) / (want.price.max() - want.price.min())
    want["cost_ratio"] = want.cost / want.amount_usd.where(want.amount_usd != 0)
    zero = set(want.line_no[want.area_m2 == 0])  # the sign of the amount decides there
    got = ledger.ledger_price_features(spark, sf001)
    same(got.where(~got.line_no.isin(list(zero) or [-1])), want[~want.line_no.isin(zero)], ["line_no"])


def test_feature_panel_lags(spark, sf001, panel):
    p = panel.dropna(subset=["design"]).assign(at=lambda x: index_of(x.month), sold=lambda x: x.target.clip(lower=0))
    items = p.set_index(["item", "at"]).sold.to_dict()
    designs = p.groupby(["design", "at"]).sold.sum().to_dict()
    rows = ledger.sales_feature_panel(spark, sf001).collect()
    assert len(rows) == len(p.dropna(subset=["size"]))
    for r in rows:
        at = r.month.year * 12 + r.month.month
        for k in (1, 2, 3):
            assert r[f"item_lag{k}"] == pytest.approx(items.get((r["item"], at - k), 0))
            assert r[f"design_lag{k}"] == pytest.approx(designs.get((r.design, at - k), 0))


def test_season_totals(spark, sf001, panel):
    got = ledger.item_season_totals(spark, sf001).toPandas()
    total = panel.groupby("item").agg(total=("target", "sum"), n=("target", "size"), up=("target", lambda t: (t > 0).sum()))
    sums = got.groupby("item")[["season_total", "n_months", "positive_months"]].sum().loc[total.index]
    np.testing.assert_allclose(sums.to_numpy(float), total.to_numpy(float), atol=1e-6)
    assert got.season.nunique() == 3


def test_lags_by_position(spark, sf001, clean):
    want = clean.groupby(["item", "month"]).quantity.sum().rename("net_quantity").reset_index()
    for k in (1, 2, 3):
        want[f"lag{k}"] = want.groupby("item").net_quantity.shift(k, fill_value=0.0)
    same(ledger.item_row_lags(spark, sf001), want, ["item", "month"])


def test_correlations(spark, sf001, panel):
    p = panel.dropna(subset=["design"]).assign(at=lambda x: index_of(x.month), sold=lambda x: x.target.clip(lower=0))
    earlier = p[["item", "at", "sold"]].assign(at=p["at"] + 1).rename(columns={"sold": "lag"})
    both = p.merge(earlier, on=["item", "at"], how="left").fillna({"lag": 0.0})
    got = {(r.var_a, r.var_b): r for r in ledger.feature_correlations(spark, sf001).collect()}
    assert len(got) == 49 and got["target", "item_lag1"].n_pairs == len(p)
    assert got["target", "item_lag1"]["corr"] == pytest.approx(np.corrcoef(both.target, both.lag)[0, 1])
    assert got["item_lag1", "target"]["corr"] == pytest.approx(got["target", "item_lag1"]["corr"])


def test_returns(spark, sf001, clean):
    c = clean.dropna(subset=["collection", "quantity"]).assign(year=lambda x: pd.to_datetime(x.month).dt.year)
    c = c.assign(sold_quantity=c.quantity.clip(lower=0), returned_quantity=-c.quantity.clip(upper=0))
    want = c.groupby(["collection", "year"])[["sold_quantity", "returned_quantity"]].sum().reset_index()
    want["return_rate"] = want.returned_quantity / want.sold_quantity.where(want.sold_quantity != 0)
    same(ledger.returns_by_collection(spark, sf001), want, ["collection", "year"])


def test_trend(spark, sf001, clean):
    want = clean.groupby("month")[["quantity", "amount"]].sum().rename(columns={"amount": "revenue"})
    want = want.reindex(pd.date_range(want.index.min(), want.index.max(), freq="MS").date, fill_value=0.0)
    want = want.rename_axis("month").reset_index()
    before, when = want.revenue.shift(), pd.to_datetime(want.month)
    want["change_pct"] = 100 * (want.revenue - before) / before.where(before != 0)
    want["seasonal_index"] = want.groupby(when.dt.month).revenue.transform("mean") / want.revenue.mean()
    want["is_peak"] = want.revenue == want.groupby(when.dt.year).revenue.transform("max")
    same(ledger.ledger_sales_trend(spark, sf001), want, ["month"])


def test_repeated_lines(spark, sf001, raw):
    columns = [c for c in raw.columns if c != "line_no"]
    groups = raw.groupby(columns, dropna=False).line_no.apply(sorted)
    want = {tuple(g) for g in groups if len(g) > 1}
    got = ledger.ledger_duplicate_lines(spark, sf001).collect()
    assert {tuple(r.line_nos) for r in got} == want and len(got) == len(want)
    assert all(r.first_line_no == r.line_nos[0] and r.n_copies == len(r.line_nos) for r in got)


def test_split_is_repeatable_and_near_its_share(spark, sf001):
    rows = ledger.panel_random_split(spark, sf001)
    first = {(r["item"], r.month): r.split for r in rows.collect()}
    assert first == {(r["item"], r.month): r.split for r in rows.repartition(5).collect()}
    assert np.mean([s == "test" for s in first.values()]) == pytest.approx(0.2, abs=0.03)
