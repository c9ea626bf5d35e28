"""From raw documents to token ids: select, remove repeats and test passages, encode.

Each stage takes the documents that the one before it kept and, but for the last, returns them with
the same columns. ``run`` writes every stage to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.llm import byte_bpe, decontaminate, importance, line_windows, queries, simhash
from kilim.session import materialize


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that also tells documents without an id apart, and the key's name."""
    key = _free(docs, "_key")
    return docs.withColumn(key, F.struct(F.col("doc_id"), F.xxhash64("text").alias("of"))), key


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents like the well written, harmless ones among those labelled; the others leave."""
    labelled = queries.labelled_texts(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    keyed, key = _keyed(docs)
    return keyed.join(importance.select_documents(keyed, labelled, key), key, "left_semi").drop(key)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of three lines, or whole shorter texts, that occur earlier; those that are nothing else leave."""
    removed = _free(docs, "_removed")
    left = line_windows.remove_repeated_passages(docs, removed=removed)
    left = left.where((F.col(removed) == 0) | F.expr("trim(both ' \\n\\t\\r' from text) != ''")).drop(removed)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; of rows equal in id and text, one."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicates(keyed, key).where(F.col(key) == F.col("component_id"))
    return keyed.join(groups, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the benchmark."""
    keyed, key = _keyed(docs)
    found = decontaminate.find_passages(keyed, spark.read.parquet(f"{base_dir}/benchmark.parquet"), key)
    return keyed.join(found.where(decontaminate.contaminated()), key, "left_anti").drop(key)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and its text decoded from them."""
    coded = byte_bpe.decode(byte_bpe.encode(docs))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("content").cast("string").alias("text"))


STAGES = [
    ("quality", select_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
