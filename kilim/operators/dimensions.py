"""Dimension tables with surrogate keys that depend on nothing but the attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Attributes are hashed to so many bits; the other eight tell up to 256 equal hashes apart.
HASH_BITS = 55


def _first_key(attributes: list[str], hash_bits: int) -> Column:
    known = [F.col(c).isNull() for c in attributes]
    return F.pmod(F.xxhash64(*attributes, *known), F.lit(1 << hash_bits)) * 256


def dimension(rows: DataFrame, attributes: list[str], key: str, hash_bits: int = HASH_BITS) -> DataFrame:
    """Distinct ``attributes`` of ``rows`` with a positive ``key`` for each.

    Nulls are equal to each other and text is compared exactly. The key is a hash, so it is the same
    for any order of rows; attributes whose hashes meet are numbered in their own order.
    """
    same = Window.partitionBy(key).orderBy(*attributes)
    place = F.row_number().over(same) - 1
    found = rows.select(*attributes).distinct().withColumn(key, _first_key(attributes, hash_bits))
    found = found.withColumn("_place", place)
    number = F.when(F.col("_place") < 256, F.col(key) + F.col("_place")).otherwise(F.raise_error(F.lit("too many equal hashes")).cast("long"))
    return found.select(number.alias(key), *attributes)


def with_key(rows: DataFrame, table: DataFrame, attributes: list[str], key: str, hash_bits: int = HASH_BITS) -> DataFrame:
    """``rows`` with the ``key`` of their ``attributes`` in ``table``, made by ``dimension``.

    Only attributes that share a hash with others are looked up, and these are next to none, so
    the rows aren't shuffled.
    """
    met = table.where(F.col(key) % 256 > 0).select(F.col(key).alias("_met"), *(F.col(c).alias(f"_met_{c}") for c in attributes))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_met_{c}")) for c in attributes))
    found = rows.join(met, same, "left").withColumn(key, F.coalesce("_met", _first_key(attributes, hash_bits)))
    return found.select(*rows.columns, key)


def check_keys(facts: DataFrame, table: DataFrame, key: str) -> None:
    """Raise an error unless every fact finds exactly one row of ``table``."""
    if not table.groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"{key} isn't unique in its dimension")
    if not facts.select(key).distinct().join(table, key, "left_anti").isEmpty():
        raise ValueError(f"facts without a dimension row for {key}")
