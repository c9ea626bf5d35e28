"""The ledger panel and stand-in evaluation against an independent pandas version on sf0.01."""

import datetime as dt
import os
import re

import pandas as pd
import pytest
from kilim.plans.ledger import item_month_panel

WORD = re.compile(r"(?<!\w)(GREY|BEIGE|GREEN|BLUE|BEJ)(?!\w)")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def sale_date(p):
    if p is None:
        return None
    p = p.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", p):
        fmt = "%Y-%m-%d %H:%M:%S"
    elif re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", p):
        fmt = "%d.%m.%Y"
    else:
        return None
    try:
        return dt.datetime.strptime(p, fmt).date()
    except ValueError:
        return None


def locale(s):
    if s is None:
        return None
    s = "".join(s.split()).replace(",", ".")
    return float(s) if DECIMAL.fullmatch(s) else None


def clean_label(c):
    if c is None:
        return None
    if c.endswith(("_K", "_M")):
        c = c[:-2]
    if c.endswith("."):
        c = c[:-1]
    return WORD.sub("", c).strip()


def pandas_clean(ledger):
    rows = []
    for r in ledger.sort_values("line_no").itertuples():
        d = sale_date(r.period)
        if d is None or (d.year, d.month) == (2025, 1) or r.size is None or "X" not in r.size:
            continue
        after = r.size.split("X", 1)[1]
        if not re.fullmatch(r"[0-9]+", after):
            continue
        length = int(after)
        m = locale(r.metres)
        q = m / (length * 0.01) if m is not None else (None if pd.isna(r.pieces) else r.pieces)
        rows.append(dict(line_no=r.line_no, item=r.item, design=r.design, size=r.size, collection=clean_label(r.collection),
                         month=d.replace(day=1), quantity=q))
    return pd.DataFrame(rows)


def pandas_panel(clean):
    months = pd.date_range(min(clean.month), max(clean.month), freq="MS").date
    out = []
    for item, g in clean.groupby("item"):
        g = g.sort_values("line_no")
        attrs = {}
        for col in ("collection", "design", "size"):
            per = g.dropna(subset=[col]).groupby("month")[col].last()
            vals = [per.get(m) for m in months]
            last = None
            for i, v in enumerate(vals):  # forward fill
                last = v if v is not None else last
                vals[i] = last
            nxt = None
            for i in range(len(vals) - 1, -1, -1):  # then backward fill
                nxt = vals[i] if vals[i] is not None else nxt
                vals[i] = nxt
            attrs[col] = vals
        sums = g.groupby("month").quantity.sum(min_count=1)
        for i, m in enumerate(months):
            t = sums.get(m)
            t = 0.0 if t is None or pd.isna(t) else float(t)
            out.append((item, m, attrs["collection"][i], attrs["design"][i], attrs["size"][i], t))
    return pd.DataFrame(out, columns=["item", "month", "collection", "design", "size", "target"])


@pytest.fixture(scope="module")
def pandas_panel_rows(sf001):
    ledger = pd.read_parquet(os.path.join(sf001, "sales_ledger.parquet"))
    ledger = ledger.astype(object).where(ledger.notna(), None)
    return pandas_panel(pandas_clean(ledger))


def test_panel_matches_pandas(spark, sf001, pandas_panel_rows):
    got = {(r.item, r.month): (r.collection, r.design, r.size, r.target) for r in item_month_panel(spark, sf001).collect()}
    want = {(r.item, r.month): (r.collection, r.design, r.size, r.target) for r in pandas_panel_rows.itertuples()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]), (k, g, w)
