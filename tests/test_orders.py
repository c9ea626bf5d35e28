"""Order enrichment and its operators on hand-made rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilim.operators.fuzzy import similar_pairs
from kilim.operators.quantiles import weighted_quantiles
from kilim.plans.orders import clean_extract, enrich
from kilim.sources.tables import STORE_ORDERS


def orders_frame(spark, rows):
    """rows: (row_id, customer_id, sales, postal_code, order_date, ship_date); other columns are made up."""
    full = []
    for rid, cust, sales, postal, od, sd in rows:
        full.append((rid, f"SO-{rid}", od, sd, "Standard", cust, f"Name {cust}", "Consumer", "Land", "City", "State",
                     postal, "North", "P1", "Home", "Rugs", "Rug", float(sales), 1, 0.0))
    return spark.createDataFrame(full, STORE_ORDERS)


def test_golden_customer_tiers(spark):
    lines = [("C1", 10), ("C2", 20), ("C3", 30), ("C4", 10), ("C4", 10), ("C4", 20), ("C5", 25), ("C5", 25), ("C6", 60)]
    rows = [(i + 1, c, s, "10001", "8/11/2017", "10/11/2017") for i, (c, s) in enumerate(lines)]
    rows.append((99, "C7", 1000, None, "1/1/2020", "2/1/2020"))  # no postal code: dropped
    e = enrich(orders_frame(spark, rows))
    tiers = {r.customer_id: r.customer_value for r in e.select("customer_id", "customer_value").distinct().collect()}
    assert tiers == {"C1": "Low", "C2": "Low", "C3": "Low", "C4": "Mid", "C5": "High", "C6": "High"}
    r = e.where(F.col("row_id") == 1).collect()[0]
    assert (r.ship_days, r.order_year, r.order_month, r.order_weekday) == (2, 2017, "November", "Wednesday")
    assert e.count() == 9


def test_weighted_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, size=300).astype(float)
    weights = rng.integers(1, 5, size=300)
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(vals, weights)], "v double, w long")
    got = weighted_quantiles(df, "v", "w", [0.1, 1 / 3, 2 / 3, 0.99], partitions=5).collect()[0]
    expanded = np.repeat(vals, weights)
    want = np.quantile(expanded, [0.1, 1 / 3, 2 / 3, 0.99])
    assert np.allclose(list(got), want)


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("min_score", [90, 80])
def test_similar_pairs_equal_brute_force(spark, min_score):
    # Made-up names for the test, with near copies, Unicode letters, empty and very short texts.
    rng = np.random.default_rng(7)
    base = ["luna ar010023 200x300", "kilim red 80x150", "orvia mx000000 120x180", "a", "", "ab", "ñandú 90"]
    texts = list(base)
    for t in base:
        for _ in range(4):
            s = list(t)
            for _ in range(rng.integers(0, 4)):
                op = rng.integers(0, 3)
                pos = int(rng.integers(0, len(s) + 1))
                if op == 0:
                    s.insert(pos, "xyzé"[int(rng.integers(0, 4))])
                elif s and op == 1:
                    del s[min(pos, len(s) - 1)]
                elif s:
                    s[min(pos, len(s) - 1)] = "q"
            texts.append("".join(s))
    df = spark.createDataFrame([(f"K{i:03d}", t) for i, t in enumerate(texts)], "id string, t string")
    got = {(r.id_a, r.id_b, r.distance) for r in similar_pairs(df, "id", "t", min_score).collect()}
    want = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2):
        d, L = lev(a, b), max(len(a), len(b))
        if L == 0 or 100 * d <= (100 - min_score) * L:
            want.add((f"K{i:03d}", f"K{j:03d}", d))
    assert got == want


def test_clean_extract_trims_and_collapses(spark):
    rows = [(1, "C1", 10, " 10001 ", "1/1/2020", "2/1/2020"), (1, "C1", 10, "10001", "1/1/2020", "2/1/2020"),
            (1, "C1", 11, "10001", "1/1/2020", "2/1/2020")]
    out = clean_extract(orders_frame(spark, rows)).collect()
    assert sorted(r.sales for r in out) == [10.0, 11.0]
    assert {r.postal_code for r in out} == {"10001"}
