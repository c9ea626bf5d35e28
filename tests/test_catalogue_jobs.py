"""Merged items and the list price check against plain Python versions; correlations against NumPy."""

import bisect
import os
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from kilim.operators.correlation import correlation_matrix
from kilim.operators.fuzzy import candidate_pairs
from kilim.plans import catalogue
from kilim.plans.ledger import clean_lines
from kilim.sources.tables import read_table
from tests.test_ledger_pandas import locale
from tests.test_orders import lev


def normal(name):
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


def test_merged_items_equal_union_of_all_pairs(spark, sf001):
    clean = catalogue.catalogue_clean(spark, sf001)
    items = {r.item_key: r for r in catalogue.current_master(clean).collect()}
    master = {k: k for k in items}

    def top(k):
        while master[k] != k:
            k = master[k]
        return k

    for a, b in combinations(sorted(items), 2):
        x, y = items[a], items[b]
        if (x.collection, x.design, x.size) == (y.collection, y.design, y.size):
            s, t = normal(x.item_name), normal(y.item_name)
            if 10 * lev(s, t) <= max(len(s), len(t)):
                low, high = sorted((top(a), top(b)))
                master[high] = low
    sizes = defaultdict(int)
    for k in items:
        sizes[top(k)] += 1
    want = {(k, r.item_name, top(k), items[top(k)].item_name, sizes[top(k)]) for k, r in items.items()}
    got = catalogue.catalogue_merged_items(spark, sf001).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_chains_of_misspelt_items_share_one_master(spark):
    # Made-up items: each name is one letter from the next, the ends differ in too many.
    names = ["luna red carpet", "luno red carpet", "lunoo red carpet", "lunoo rod carpet", "lunoo rod carpot"]
    rows = [("f", "2024-07-31", f"K{i}", n, "Luna", None, "1X2") for i, n in enumerate(names)]
    rows.append(("f", "2024-07-31", "A0", names[0], "Luna", "D", "1X2"))  # another design
    df = spark.createDataFrame(rows, "export_file string, export_date string, item_key string, item_name string, collection string, design string, size string")
    df = df.selectExpr("export_file", "cast(export_date as date) as export_date", "item_key", "item_name", "collection", "design", "size",
                       "cast(null as string) as colour", "'pcs' as unit", "1.0D as list_price", "'active' as status", "cast(null as timestamp) as updated_at")
    got = {r.item_key: r.master_key for r in catalogue.merged_items(df).collect()}
    assert got == {"A0": "A0"} | {f"K{i}": "K0" for i in range(5)}


def test_list_prices_equal_search_line_by_line(spark, sf001):
    clean = catalogue.catalogue_clean(spark, sf001).collect()
    listed = defaultdict(list)
    for r in clean:
        if r.list_price is not None:
            listed[normal(r.item_name)].append(r)
    first = min(r.export_date for r in clean)
    want = {}
    for line in clean_lines(read_table(spark, sf001, "sales_ledger")).collect():
        if line.sale_date < first:
            continue
        rows = [r for r in listed[normal(line["item"])] if r.export_date <= line.sale_date]
        row = min(rows, key=lambda r: (-r.export_date.toordinal(), r.item_key, r.export_file), default=None)
        sold = None if row is None else {"m": locale(line.metres), "pcs": line.pieces}.get(row.unit)
        amount = locale(line.amount)
        due = None if sold is None else row.list_price * sold
        want[line.line_no] = (row and row.item_key, row and row.export_date, row and row.list_price, amount, due,
                              amount / due if due and amount is not None else None)
    got = catalogue.ledger_list_price_check(spark, sf001).collect()
    assert len(got) == len(want) > 100 and sum(r.price_ratio is not None for r in got) > 50
    for r in got:
        w = want[r.line_no]
        assert (r.item_key, r.export_date, r.list_price) == w[:3]
        assert (r.amount, r.list_amount, r.price_ratio) == tuple(v if v is None else pytest.approx(v) for v in w[3:])


def test_correlations_of_many_columns_equal_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 50)) + 1e6
    x[:, 1] += 2 * x[:, 0]
    x[:, 2] = 7.1  # constant
    gaps = rng.random(x.shape) < 0.1
    gaps[2:, 3] = True  # at most two values
    df = pd.DataFrame(x, columns=[f"v{i}" for i in range(50)]).mask(gaps)
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in df.to_numpy()]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in df.columns)).repartition(5)
    got = {(r.var_a, r.var_b): r for r in correlation_matrix(table, list(df.columns)).collect()}
    want = df.corr()
    assert len(got) == 2500
    for (a, b), r in got.items():
        assert r.n_pairs == (df[a].notna() & df[b].notna()).sum()
        if "v2" in (a, b):
            assert r["corr"] is None
        elif "v3" not in (a, b):
            assert r["corr"] == pytest.approx(want.loc[a, b], abs=1e-9)


def test_two_segments_leave_few_candidates(spark, sf001):
    names = {normal(r.item_name) for r in catalogue.catalogue_clean(spark, sf001).collect()}
    texts = spark.createDataFrame([(n, len(n)) for n in names], "t string, len int")
    found = {(r.t_a, r.t_b) for r in candidate_pairs(texts).collect()}
    true = {(a, b) for a, b in combinations(sorted(names), 2) if 10 * lev(a, b) <= max(len(a), len(b))}
    assert true <= found and len(found) < len(names) * len(names) / 50
