"""The dashboard's data model: sales facts with customer, product, place and date tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.functions.dates import month_name, weekday_name
from kilim.operators.dimensions import check_keys, dimension, with_key
from kilim.plans.orders import kept_lines
from kilim.session import materialize, work_path
from kilim.sources.tables import read_table

DIMENSIONS = {
    "customer": ["customer_id", "customer_name", "segment"],
    "product": ["product_id", "category", "sub_category", "product_name"],
    "place": ["country", "region", "state", "city", "postal_code"],
}
FACTS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_key", "product_key", "place_key",
    "sales", "quantity", "discount",
]


def date_table(facts: DataFrame) -> DataFrame:
    """One row per day from the first to the last order or shipment: day, year, month, weekday."""
    days = facts.select(F.explode(F.array("order_date", "ship_date")).alias("day")).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = days.where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.select("day", F.year("day").alias("year"), month_name("day").alias("month"), weekday_name("day").alias("weekday"))


def write_star_schema(orders: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the tables ``sales``, ``customer``, ``product``, ``place`` and ``date`` of an order
    extract and return their paths.

    There is a fact for every order line with a postal code, repeated lines included. Keys stand for
    all attributes of their table and stay the same in a rerun. An error is raised if a fact doesn't
    find exactly one row in each table.
    """
    spark = orders.sparkSession
    paths = {name: os.path.join(out_dir, name) for name in ("sales", *DIMENSIONS, "date")}
    facts = materialize(kept_lines(orders), "order-lines")
    for name, attributes in DIMENSIONS.items():
        dimension(facts, attributes, f"{name}_key").write.mode("overwrite").parquet(paths[name])
        facts = with_key(facts, spark.read.parquet(paths[name]), attributes, f"{name}_key")
    facts.select(*FACTS).write.mode("overwrite").parquet(paths["sales"])
    facts = spark.read.parquet(paths["sales"])
    date_table(facts).write.mode("overwrite").parquet(paths["date"])
    for name in DIMENSIONS:
        check_keys(facts, spark.read.parquet(paths[name]), f"{name}_key")
    return paths


def dashboard_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts of the dashboard's data model, written with their dimension tables."""
    paths = write_star_schema(read_table(spark, base_dir, "store_orders"), work_path(spark, "star-schema", unique=True))
    return spark.read.parquet(paths["sales"])
