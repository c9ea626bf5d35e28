"""Ranked search against a brute-force version, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kilim.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    for item, words in asked.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        yield from ((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 100])
def test_ranks_equal_brute_force(spark, block_bytes):
    rng = random.Random(1)
    words = ["the", "of", "É1", "Zu", "漢", "a", "x_y", "10"] + [f"w{i}" for i in range(1500)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, [300] * 8 + [1] * 1500, k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(400 + i, t) for i, t in docs[:100]] + [(None, docs[7][1]), (7, docs[7][1]), (900, None), (901, " !")]
    items = [(i, text(rng.choice([1, 5, 30]))) for i in range(20)] + [(3, "more of item 3"), (30, None), (31, "unknown"), (None, "the w1"), (32, " ".join(words))]
    made = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    got = lexical_search.rank_documents(made, spark.createDataFrame(items, "item_id long, text string"), 9, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(docs, items, 9), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [("q", 1, 1)]


def test_products_stay_exact_for_huge_counts():
    n, counts = np.array([10**12, 3]), np.array([10**9, 1])
    got = lexical_search.impacts(n, counts, 10**10, 10**13)
    assert got.tolist() == [10**9 * c // (1000 * c + 20 * (50 + 50 * k * 10**10 // 10**13)) for k, c in zip(n.tolist(), counts.tolist())]
