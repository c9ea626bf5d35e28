"""The dashboard's data model: keys, joins without loss, and equal hashes."""

import pytest
from pyspark.sql import functions as F

from kilim.operators.dimensions import check_keys, dimension, with_key
from kilim.plans.orders import kept_lines
from kilim.plans.star_schema import DIMENSIONS, write_star_schema
from kilim.sources.tables import STORE_ORDERS, read_table
from tests.conftest import assert_same_rows


def test_facts_join_back_to_the_order_lines(spark, sf0001, tmp_path):
    orders = read_table(spark, sf0001, "store_orders")
    orders = orders.withColumn("segment", F.when(F.col("row_id") % 7 > 0, F.col("segment")))
    paths = write_star_schema(orders, str(tmp_path / "a"))
    facts = spark.read.parquet(paths["sales"])
    joined = facts
    for name in DIMENSIONS:
        joined = joined.join(spark.read.parquet(paths[name]), f"{name}_key")
    lines = kept_lines(orders).drop("ship_days", "order_year", "order_month", "order_weekday")
    assert_same_rows(joined.select(*lines.columns), lines)
    days = spark.read.parquet(paths["date"]).agg(F.count("*"), F.datediff(F.max("day"), F.min("day")) + 1).first()
    assert days[0] == days[1] and facts.join(spark.read.parquet(paths["date"]), F.col("day") == F.col("order_date")).count() == facts.count()
    again = write_star_schema(orders.repartition(5), str(tmp_path / "b"))
    assert_same_rows(spark.read.parquet(again["sales"]), facts)


@pytest.mark.parametrize("hash_bits", [0, 3, 55])
def test_equal_hashes_get_keys_of_their_own(spark, hash_bits):
    values = [None, "", "a", "A", "a ", "b"]
    rows = spark.createDataFrame([(x, y) for x in values for y in values] * 2, "x string, y string").repartition(4)
    table = dimension(rows, ["x", "y"], "key", hash_bits)
    keyed = with_key(rows, table, ["x", "y"], "key", hash_bits)
    got = {(r.x, r.y): r.key for r in table.collect()}
    assert len(got) == len(set(got.values())) == 36 and min(got.values()) >= 0
    assert all(got[r.x, r.y] == r.key for r in keyed.collect()) and keyed.count() == 72
    check_keys(keyed, table, "key")


def test_facts_without_a_dimension_row_are_an_error(spark):
    facts, table = spark.createDataFrame([(1,), (2,)], "key long"), spark.createDataFrame([(1,)], "key long")
    for wrong in (table, facts.union(table)):
        with pytest.raises(ValueError):
            check_keys(facts, wrong, "key")


def test_an_extract_without_lines_gives_empty_tables(spark, tmp_path):
    paths = write_star_schema(spark.createDataFrame([], STORE_ORDERS), str(tmp_path))
    assert [spark.read.parquet(p).count() for p in paths.values()] == [0] * 5
