"""Results do not depend on input order or partitioning."""

from pyspark.sql import functions as F
from kilim.plans.ledger import clean_lines
from kilim.plans.orders import enrich
from kilim.plans.planning import build_plan, rounded_plan
from kilim.sources.tables import read_table
from tests.conftest import assert_same_rows


def scrambled(df, n, seed):
    return df.repartition(n).orderBy(F.rand(seed)).repartition(n + 2)


def test_plan_independent_of_order(spark, sf001):
    p, q = read_table(spark, sf001, "loom_programs"), read_table(spark, sf001, "loom_queue")
    a = rounded_plan(build_plan(p, q)["plan"])
    b = rounded_plan(build_plan(scrambled(p, 5, 1), scrambled(q, 3, 2))["plan"])
    assert_same_rows(a, b)


def test_enrichment_independent_of_order(spark, sf001):
    o = read_table(spark, sf001, "store_orders")
    assert_same_rows(enrich(o), enrich(scrambled(o, 7, 3)))
