"""Token files: ids equal to those of the tokenizers library, and read back as they were written."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from kilim.llm import token_files

BITS = ["a", "the", " ", "  ", "\n", " \n", " ", "é", "漢", "1", "'s", "!!", ".", "\u0085", "\U0001f600", "Word", " word", "\x1c", "<|endoftext|>"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_in_order_equal_the_public_library(spark):
    rng, known = random.Random(2), tokenizer()
    texts = [None, "", " ", "a  ", "x" * 5000] + ["".join(rng.choices(BITS, k=rng.randint(0, 40))) for _ in range(3000)]
    ids = rng.sample(range(-5000, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, "made up") for i, t in zip(ids, texts)], "doc_id long, text string, start string").repartition(4)
    folder = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(docs, folder)
    got = {r.doc_id: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for i, text in sorted(zip(ids, texts)):
        expected = known.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[i] == (start, len(expected), expected), text
        start += len(expected)


@pytest.mark.parametrize("vocabulary", [1, 5, 300, 70_000, 20_000_000])
def test_blocks_hold_ids_of_all_lengths(vocabulary):
    rng = np.random.default_rng(3)
    tokens = [rng.integers(0, vocabulary, n).astype(np.uint32) for n in (1, 7, 0, 70_000, 2)]
    lengths = np.array([len(t) for t in tokens])
    [(doc_ids, counts, ids)] = token_files.unpack(memoryview(token_files.pack(np.array([3, 1, 4, 1, 5]), lengths, np.concatenate(tokens))))
    assert doc_ids.tolist() == [3, 1, 4, 1, 5] and counts.tolist() == [len(t) for t in tokens]
    assert (ids == np.concatenate(tokens)).all()


def test_several_files_and_blocks_missing_ids_and_empty_tables(spark):
    rows = [(None, "no id"), (None, "no id"), (1, "one text"), (1, "one text")] + [(i, f"text {i}") for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = tempfile.mkdtemp() + "/tokens"
    made = token_files.write_token_files(docs, small)
    got = sorted(token_files.read_token_files(spark, small).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 1, 1, *range(2, 60)] and made.count() > 1
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:]))
    token_files.write_token_files(docs.limit(0), small + "-none")
    assert token_files.read_token_files(spark, small + "-none").count() == 0
