"""A tiny commit log kept as a Spark-written table next to the data it describes.

Each committed unit of work (a merged export, a merged batch, a streamed micro-batch) appends
one row. Readers trust only committed units, so a crash between writing data and committing
leaves a unit that is simply redone, and redoing it overwrites the same partitions.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("unit", T.StringType()), T.StructField("seq", T.LongType())])


def committed(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(unit, seq) of every committed unit, in commit order. The log has one row per unit."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, "_commits")).collect()
    except AnalysisException:
        return []
    return sorted(((r.unit, r.seq) for r in rows), key=lambda x: x[1])


def commit(spark: SparkSession, root: str, unit: str, seq: int) -> None:
    spark.createDataFrame([(unit, seq)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "_commits"))
