"""Monthly trend tables: dense month spine, change on the previous month, seasonal index, peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_spine(monthly: DataFrame, month: str = "month") -> DataFrame:
    """Every month from the least to the greatest ``month`` of ``monthly``."""
    bounds = monthly.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(month)
    )


def densify(monthly: DataFrame, fill: dict[str, object], month: str = "month") -> DataFrame:
    """Left-join ``monthly`` onto its month spine and fill the empty months with ``fill``."""
    dense = month_spine(monthly, month).join(monthly, month, "left")
    for c, v in fill.items():
        dense = dense.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(monthly.schema[c].dataType)))
    return dense


def trend_table(monthly: DataFrame, value: str) -> DataFrame:
    """Add change_pct, seasonal_index and is_peak to a dense table with one row per month.

    The table is one row per month, so the global windows here run over a few hundred rows.
    """
    prev = F.lag(value).over(Window.orderBy("month"))
    monthly = monthly.withColumn(
        "change_pct",
        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * (F.col(value) - prev) / prev
        ),
    )
    cal = Window.partitionBy(F.month("month"))
    overall = Window.partitionBy(F.lit(1))
    monthly = monthly.withColumn("seasonal_index", F.try_divide(F.avg(value).over(cal), F.avg(value).over(overall)))
    return monthly.withColumn("is_peak", F.col(value) == F.max(value).over(Window.partitionBy(F.year("month"))))
