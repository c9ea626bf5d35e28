"""The pipeline on real tables: every stage keeps the columns and only takes documents away."""

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_the_last_gives_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # near copies made up for the test: the same words, further apart
    copies = docs.where("doc_id < 100").withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn("text", F.expr("replace(text, ' ', '  ')"))
    docs = docs.union(copies)
    columns, ids = docs.dtypes, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, sf001), "test")
        kept = [r[0] for r in docs.select("doc_id").collect()]
        assert docs.dtypes == columns and len(set(kept)) == len(kept) < len(ids), name
        assert set(kept) < ids
        ids = set(kept)
    tokens = pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {(r.doc_id, r.text) for r in tokens.select("doc_id", "text").collect()} == {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    assert tokens.where("n_tokens = 0").count() == 0


def test_one_row_stays_of_repeated_rows_and_of_equal_texts_without_an_id(spark):
    rows = [(1, "one text given twice"), (1, "one text given twice"), (None, "another without any id"), (None, "another without any id"), (2, "something else altogether")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect()), key=str) == sorted(set(rows), key=str)


def test_empty_documents_and_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({"_key": F.lit("k"), "_removed": F.lit(7)})
    for rows in (docs, docs.limit(0)):
        for name, stage in pipeline.STAGES[:-1]:
            rows = pipeline.materialize(stage(spark, rows, sf001), "test")
            assert rows.dtypes == docs.dtypes, name
            assert rows.where("_key = 'k' and _removed = 7").count() == rows.count()
        tokens = pipeline.STAGES[-1][1](spark, rows, sf001)
        assert tokens.count() == rows.count()
