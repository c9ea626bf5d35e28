"""Quality selection by importance resampling with hashed n-gram models.

Labelled documents form classes, of which one is the target. Every class gets a generative model:
in how many texts each hashed n-gram occurs. The raw text is the mixture of all classes in
their shares, corrected by how much more often each n-gram occurs in all documents than in the
labelled ones; so text of a kind that has no labels isn't taken for the target. A document's weight is how much more likely the target model makes it than the
raw one; documents are drawn by weight without replacement, with the Gumbel top-k trick.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilim.llm.arrow_text import sliced
from kilim.session import materialize

BITS = 20
BUCKETS = 1 << BITS
#: Labelled documents used at most; the same ones each time.
FITTED = 40_000
#: All classes use an n-gram alike unless their counts are less likely than so many standard deviations.
CHANCE = 5.0
#: Log ratios up to this don't count: they come from a class's share of a language or topic, say.
INDIFFERENT = 1.0
#: One n-gram counts for no more than this, so that a single stray word doesn't decide on a text.
DECISIVE = 1.5
ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.array([pow(0x100000001B3, i, 1 << 64) for i in range(1, 65)], np.uint64)

_b = np.arange(256)
LOWER = np.where((_b >= 65) & (_b <= 90), _b + 32, _b).astype(np.uint8)
#: 0 white space and control characters, 1 letters and digits and all beyond ASCII, 2 signs.
KIND = np.select([_b <= 32, (LOWER >= 97) & (LOWER <= 122) | (_b >= 48) & (_b <= 57) | (_b >= 128)], [0, 1], 2).astype(np.uint8)


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and signs in joined texts, and the text that each is from."""
    kind = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    words = np.add.reduceat((LOWER[data] + np.uint64(1)) * POWERS[place & 63], starts)
    kept = kind[starts] > 0
    return words[kept] * ODD, np.searchsorted(ends, starts[kept], side="right") - 1


def ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams in joined texts: bucket, text, weight.

    They are single words and signs, and one for three equal words in a row, whatever the word.
    The weight is log2(1 + n) for n occurrences in the text.
    """
    words, texts = words_of(data, ends)
    same = (words[2:] == words[:-2]) & (words[1:-1] == words[:-2]) & (texts[2:] == texts[:-2])
    buckets = np.concatenate([words >> np.uint64(64 - BITS), np.full(same.sum(), 1, np.uint64)]).astype(np.int64)
    once, n = np.unique(np.concatenate([texts, texts[2:][same]]) << BITS | buckets, return_counts=True)
    return once & BUCKETS - 1, once >> BITS, np.log2(1 + n)


def least_runs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least hash of five words in a row of each text; near copies mostly share it."""
    words, texts = words_of(data, ends)
    runs = np.zeros_like(words)
    for i in range(5):
        runs = runs * np.uint64(0x100000001B3) + np.concatenate([words[i:], np.zeros(min(i, len(words)), np.uint64)])
    for shift, odd in ((29, 0xBF58476D1CE4E5B9), (32, 0x94D049BB133111EB)):
        runs = (runs ^ runs >> np.uint64(shift)) * np.uint64(odd)
    least = np.full(len(ends) - 1, 2**64 - 1, np.uint64)
    np.minimum.at(least, texts, runs)
    return least.view(np.int64)


def without_copies(labelled: DataFrame) -> DataFrame:
    """One document (id, text, class) of those in a class that share their least run of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, ends in sliced(batch.column(2)):
                own = [c.slice(row, stop - row) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(least_runs(data, ends))], names=["id", "class", "least"])

    kind = labelled.schema["id"].dataType.simpleString()
    runs = labelled.select("id", "class", "text").mapInArrow(run, f"id {kind}, class long, least long")
    return labelled.join(runs.groupBy("class", "least").agg(F.min("id").alias("id")).select("id", "class"), ["id", "class"], "left_semi")


def class_counts(labelled: DataFrame) -> DataFrame:
    """(class, bucket, n) over texts with a class; bucket -1 counts the texts. Every task sends its sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            classes = np.asarray(batch.column(0))
            for row, stop, data, ends in sliced(batch.column(1)):
                buckets, texts, _ = ngrams(data, ends)
                owner = classes[row:stop][texts]
                for c in np.unique(classes[row:stop]).tolist():
                    own = owner == c
                    n = np.bincount(buckets[own], minlength=BUCKETS + 1)
                    n[-1] = (classes[row:stop] == c).sum()
                    sums[c] = sums.get(c, 0) + n
        for c, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), c)), pa.array(at), pa.array(n[at])], names=["class", "bucket", "n"])

    return labelled.mapInArrow(run, "class long, bucket long, n long").groupBy("class", "bucket").agg(F.sum("n").alias("n"))


def log_ratios(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios (class, bucket) of n-gram frequencies to those of class 0, and each class's number of texts."""
    counts = class_counts(texts).toArrow()
    c, bucket, count = (np.asarray(x) for x in counts.combine_chunks().columns)
    n = np.zeros((int(c.max(initial=0)) + 1, BUCKETS + 1))
    n[c, bucket] = count
    sizes, n = n[:, -1], n[:, :-1]
    share = n.sum(axis=0) / max(1, n.sum())
    usual = n.sum(axis=1, keepdims=True) * share
    deviance = 2 * (n * np.log(np.divide(n, usual, out=np.ones_like(n), where=n > 0))).sum(axis=0)
    n = np.where(deviance > CHANCE**2, n, usual)
    models = np.log((n + 0.5) / (usual + 0.5))  # against the frequency in all classes
    ratios = models - models[0]
    ratios = np.sign(ratios) * np.clip(np.abs(ratios) - INDIFFERENT, 0, DECISIVE)
    return ratios.astype(np.float32), sizes


def fit(labelled: DataFrame, raw: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log ratios (class, bucket) to class 0, the target, each class's log share of documents, and
    log ratios (bucket) of the raw text to the labelled one.

    ``labelled`` has an id, text and class (0 for the target, then 1, 2, ...), ``raw`` the text of
    all documents as its only column. An n-gram counts once for each text, and near copies in a
    class as one text; against the raw text, which has its copies too, they all count. The model
    has a fixed size.
    """
    known = labelled.select("id", F.col("class").cast("long").alias("class"), "text").where("class is not null")
    ratios, sizes = log_ratios(without_copies(known).select("class", "text"))
    if not sizes[0]:
        raise ValueError("no labelled document belongs to the target")
    both = known.select(F.lit(0).cast("long"), "text").union(raw.select(F.lit(1).cast("long"), "*"))
    with np.errstate(divide="ignore"):
        return ratios, np.log(sizes / sizes.sum()), log_ratios(both)[0][-1]


def log_weights(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, log_weight, p_target) of every document; null texts are empty."""
    own = docs.select(doc_id, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, shares, unlabelled = shared.value
        for batch in batches:
            for row, stop, data, ends in sliced(batch.column(1)):
                buckets, texts, weights = ngrams(data, ends)
                sums = np.stack([np.bincount(texts, r[buckets] * weights, minlength=stop - row) for r in ratios], axis=1)
                weight = -reduce(np.logaddexp, (sums + shares).T)  # target over the mixture
                # the labelled kinds are part of the raw text, which so is never less likely than their mixture
                weight -= np.maximum(0, np.bincount(texts, unlabelled[buckets] * weights, minlength=stop - row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(weight), pa.array(np.exp(weight + shares[0]))], names=[doc_id, "log_weight", "p_target"]
                )

    return own.mapInArrow(run, f"`{doc_id}` {own.schema[0].dataType.simpleString()}, log_weight double, p_target double")


def gumbel(seed: int, *key: str) -> Column:
    """Noise of the standard Gumbel distribution, the same for the same key."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(u))


def kth_largest(df: DataFrame, column: str, k: int, bits: int = 12) -> int:
    """The k-th largest value of a non-negative long column, from counts of ever finer ranges."""
    floor, width = 0, 60
    while width > 0:
        width = max(0, width - bits)
        cell = F.shiftrightunsigned(F.col(column) - floor, width)
        inside = df.where((F.col(column) >= floor) & (F.col(column) < floor + (1 << min(62, width + bits))))
        for value, n in sorted((tuple(r) for r in inside.groupBy(cell.alias("c")).count().collect()), reverse=True):
            if n >= k:
                floor += value << width
                break
            k -= n
    return floor


def select_documents(
    docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int | None = None, seed: int = 0, temperature: float = 0.05
) -> DataFrame:
    """(doc_id, log_weight, p_target) of ``k`` documents drawn by importance weight.

    By default k is the number of documents that are more likely than not of the target, so that a
    clean document is hardly ever left out and a poor one hardly ever drawn. At ``temperature`` 1
    chances follow the weights, below it they lean towards the best. ``labelled`` is as for
    ``fit``; the raw text is that of ``docs``. Documents tied with the last one drawn are drawn too, so repeated rows go together.
    Null and empty texts have the weight that the shares of the classes give them. With no
    documents the result is empty; without any labelled target document there is no model, and an error.
    """
    if docs.isEmpty():
        return docs.select(doc_id, F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("p_target"))
    weighed = materialize(log_weights(docs, fit(labelled, docs.select(text)), doc_id, text).withColumnRenamed(doc_id, "_id"), "weights")
    # a long that sorts like the noisy weight, which is far from the bounds for any text
    key = F.round((F.greatest(F.lit(-1e9), F.col("log_weight")) + gumbel(seed, "_id") * temperature + 2e9) * (1 << 20)).cast("long")
    drawn = weighed.withColumn("_key", key)
    if k is None:
        k = weighed.where("p_target >= 0.5").count()
    least = kth_largest(drawn, "_key", k) if k > 0 else 1 << 62
    return drawn.where(F.col("_key") >= least).select(F.col("_id").alias(doc_id), "log_weight", "p_target")
