"""Typed readers for the five raw inputs.

Every table is read with an explicit schema that matches the columns as delivered (text stays
text). Readers take the folder holding the tables; nothing here names a particular folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_LEDGER = _schema(
    ("line_no", L), ("source_file", S), ("period", S), ("item", S), ("counterparty", S),
    ("collection", S), ("warehouse", S), ("design", S), ("size", S), ("pieces", D),
    ("metres", S), ("area_m2", S), ("amount", S), ("amount_usd", S), ("cost", S), ("comment", S),
)

LOOM_PROGRAMS = _schema(
    ("source_file", S), ("row_seq", L), ("machine", S), ("program", S), ("hours", D),
    ("fabric_cm", D), ("path_def", S), ("loom_width_cm", D), ("length_cm", D),
    ("lane1_cm", D), ("lane2_cm", D), ("lane3_cm", D), ("comment", S),
)

LOOM_QUEUE = _schema(
    ("source_file", S), ("row_seq", L), ("machine", S), ("queue_end", S),
    ("current_program", S), ("status", S),
)

STORE_ORDERS = _schema(
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
    ("customer_id", S), ("customer_name", S), ("segment", S), ("country", S), ("city", S),
    ("state", S), ("postal_code", S), ("region", S), ("product_id", S), ("category", S),
    ("sub_category", S), ("product_name", S), ("sales", D), ("quantity", I), ("discount", D),
)

CATALOGUE_EXPORTS = _schema(
    ("export_file", S), ("export_date", T.DateType()), ("item_code", S), ("item_name", S),
    ("collection", S), ("design", S), ("size", S), ("colour", S), ("unit", S),
    ("list_price", D), ("status", S), ("updated_at", T.TimestampNTZType()),
)

SALES_WORKBOOKS = _schema(("source_file", S), ("content", T.BinaryType()))

SCHEMAS: dict[str, T.StructType] = {
    "sales_ledger": SALES_LEDGER,
    "loom_programs": LOOM_PROGRAMS,
    "loom_queue": LOOM_QUEUE,
    "store_orders": STORE_ORDERS,
    "catalogue_exports": CATALOGUE_EXPORTS,
    "sales_workbooks": SALES_WORKBOOKS,
}


FILES_PER_BATCH = 1000


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a raw table as a stream of arriving parquet files.

    ``source`` is a folder where files of the table land, named ``<name>*.parquet`` (so one
    landing folder can serve several tables). A table ``<name>.parquet`` matches too, be it a file
    or a folder of part files. A batch takes ``max_files`` files, by default 1000; the next one goes on from there.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files or FILES_PER_BATCH)
    return reader.parquet(os.path.join(source, f"{name}*.parquet"))
