"""Ranked lexical search: the documents that fit each of many questions best, by exact scores.

Terms are runs of ASCII letters, digits and other non-ASCII characters, with A-Z in lower case. All
questions are scored at once: impacts of a tile of documents times weights of a tile of terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilim.llm.arrow_text import text_slices, utf8
from kilim.session import materialize

#: Text of questions scored together; each task holds the weights of one such block.
BLOCK_BYTES = 256 << 10
#: A sum over so many terms stays below 2**53, so that floating-point products and sums are exact:
#: a weight is under 45,000 for any 64-bit number of documents, and an impact is at most a million.
TILE_TERMS, TILE_DOCS = 1024, 1024
NO_ID = -(2**63)

_codes = bytes(range(256))
_kept = bytes(c for c in _codes if c >= 0x80 or chr(c).isalnum())
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in _kept else 32 for c in _codes)


def terms(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): the number of terms in each text, and how often it has which of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            data, ends = utf8(batch.column(1))
            for row, stop in text_slices(ends):
                n, ids, counts = [], [], []
                for a, b in zip(ends[row:stop].tolist(), ends[row + 1 : stop + 1].tolist()):
                    words = terms(data[a:b].tobytes())
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    n.append(len(words))
                    ids.append(list(found))
                    counts.append(list(found.values()))
                columns = [batch.column(0).slice(row, stop - row), pa.array(n, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def impacts(n: np.ndarray, counts: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What each term of a document adds per unit of weight: more for more occurrences, less in longer texts."""
    exact = np.int64 if 50 * docs * int(n.max(initial=0)) < 2**63 else object
    length = 50 + (50 * n.astype(exact) * docs // total).astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class Best:
    """The ``k`` best (question, document, score) of every question so far; of equal scores, those with smaller ids."""

    def __init__(self, questions: int, k: int):
        self.k, self.least = k, np.zeros(questions, np.int64)
        self.kept = np.empty((3, 0), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``ids`` and a column for each question."""
        row, question = np.nonzero((scores >= self.least) & (scores > 0))
        rows = np.concatenate([self.kept, [question, ids[row], scores[row, question]]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.kept = rows[:, place < self.k]
        full = rows[:, place == self.k - 1]
        self.least[full[0]] = full[2]


def _search(docs: DataFrame, questions: list[set[bytes]], k: int) -> DataFrame:
    """(question, doc_id, score): candidates for the ``k`` best documents of each question, by its number."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*questions)))}
    counted = materialize(count_terms(docs, vocabulary), "terms")
    n_docs, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # at most a row for each term of the vocabulary
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(vocabulary), len(questions)))
    for i, question in enumerate(questions):
        for term in map(vocabulary.__getitem__, question):
            if term in holding:
                weights[term, i] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        best = Best(weights.shape[1], k)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                row = np.repeat(np.arange(len(tile)), tile.column(2).value_lengths())
                term, count = (np.asarray(tile.column(i).flatten()) for i in (2, 3))
                impact = impacts(np.asarray(tile.column(1))[row], count, n_docs, total)
                scores = np.zeros((len(tile), weights.shape[1]), np.int64)
                for first in range(0, len(weights), TILE_TERMS):
                    part = weights[first : first + TILE_TERMS]
                    inside = (term >= first) & (term < first + len(part))
                    dense = np.zeros((len(tile), len(part)))
                    dense[row[inside], term[inside] - first] = impact[inside]
                    scores += (dense @ part).astype(np.int64)
                best.add(np.asarray(tile.column(0).fill_null(NO_ID)), scores)
        question, ids, found = best.kept
        yield pa.RecordBatch.from_arrays([pa.array(question), pa.array(ids, mask=ids == NO_ID), pa.array(found)], names=["question", "doc_id", "score"])

    return counted.mapInArrow(score, "question long, doc_id long, score long")


def rank_documents(
    docs: DataFrame,
    questions: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(item id, rank, document id, score) of the ``k`` documents that fit each question best.

    A question's terms count once each. Rare terms weigh more, further occurrences in a document
    count less and less, and long documents less than short ones. Only scores above 0 are listed;
    equal scores are ranked by document id, missing ones first. Questions without known terms have
    no rows. Rows that share an item id are one question, and repeated documents are ranked one by
    one. Document ids are whole numbers.

    The questions are a stated set: they are sent to the tasks in blocks of about ``block_bytes``,
    and each block is scored against all documents. Texts need no shuffle.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = questions.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    spark, kind = docs.sparkSession, asked.schema["item"].dataType.simpleString()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = spark.createDataFrame([], f"item {kind}, doc_id long, score long")
    for block in range(blocks):
        words: dict = {}
        for item, question in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            words.setdefault(item, set()).update(terms((question or "").encode()))
        if any(words.values()):
            names = spark.createDataFrame(list(enumerate(words)), f"question long, item {kind}")
            found = found.unionByName(_search(own, list(words.values()), k).join(F.broadcast(names), "question").drop("question"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")
