"""Writers: CSV extracts and partitioned result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Quotes are doubled inside quoted fields, backslashes are plain text, and white space is kept.
CSV_OPTIONS = {
    "header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row and no index column; a missing value is an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Rows of CSV files with a header row each, typed by ``schema``.

    Quoted fields may hold commas, quotes and line breaks, so a file is read by one task; give large
    extracts as several files. Text is kept as it stands, but empty text is null, as is a value that
    doesn't have its column's type. A file whose header doesn't name the schema's columns in their
    order is an error.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str], fmt: str = "parquet") -> None:
    """Write a result table partitioned by ``partition_by``.

    Only the partitions present in ``df`` are replaced (dynamic partition overwrite), so a rerun
    of one snapshot replaces that snapshot and never appends a second copy of it.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )
