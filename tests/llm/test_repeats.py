"""Operators that find repeated text, against brute-force versions on rows made up here."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from kilim.llm import line_windows, simhash
from kilim.operators.components import connected_components
from kilim.llm.repeated_spans import remove_repeated_spans

DOCS = "doc_id long, text string, source string, _id string"


def table(spark, texts, partitions=3):
    """Texts as documents, with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "made up", "x") for i, t in enumerate(texts)], DOCS).repartition(partitions)


def letters(rng, n):
    return "".join(rng.choice("abcdefgh é") for _ in range(n))


def test_repeated_spans_equal_brute_force(spark):
    rng = random.Random(3)
    base, part = letters(rng, 3000), letters(rng, 500)
    texts = [base, base, base[:900] + "X" + base[901:], base[1000:1399], part + letters(rng, 50) + part, "ab" * 600, "", None]
    for _ in range(40):
        at = rng.randint(0, 2500)
        texts.append(letters(rng, rng.randint(0, 300)) + base[at : at + rng.randint(380, 500)] + letters(rng, rng.randint(0, 300)))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    got = {r.doc_id: r for r in remove_repeated_spans(table(spark, texts)).collect()}
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for j in range(len(b) - 399):
            if seen[b[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), sum(gone))
        assert bytes(got[i].content) == bytes(x for x, y in zip(b, gone) if not y)
        assert sum(s.end - s.begin for s in got[i].spans) == sum(gone)


def expected_lines(texts):
    first, covered = {}, {}
    for i, t in enumerate(texts):
        lines = [x.strip(" \t\r") for x in (t or "").split("\n")]
        for j in range(max(1, len(lines) - 2)):
            window = tuple(lines[j : j + 3])
            if any(window) and first.setdefault(window, (i, j)) != (i, j):
                covered.setdefault(i, set()).update(range(j, j + len(window)))
    return {i: t if i not in covered else "\n".join(x for j, x in enumerate(t.split("\n")) if j not in covered[i]) for i, t in enumerate(texts)}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice(["a", "b", "c ", "", "d"]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += [None, "", "a\na\na\na\na", "one\ntwo", "one\ntwo", "\n\n\n\n", "\n\n\n\n"]
    texts += ["one\ntwo\n", "one", " one", "two", "one\n", "\none", "one\n ", " ", " "]
    out = line_windows.remove_repeated_passages(table(spark, texts), removed="gone")
    assert out.columns == ["doc_id", "text", "source", "_id", "gone"]
    rows, expected = out.collect(), expected_lines(texts)
    assert {r.doc_id: r.text for r in rows} == expected
    assert all((r.gone > 0) == (r.text != texts[r.doc_id]) and r.gone <= (texts[r.doc_id] or "").count("\n") + 1 for r in rows)


def test_every_line_stays_at_its_first_place(spark):
    rng = random.Random(6)
    texts = ["\n".join(rng.choice("abcdefg") for _ in range(12)) for _ in range(30)]
    kept = {r.doc_id: r.text for r in line_windows.remove_repeated_passages(table(spark, texts)).collect()}
    assert {x for t in texts for x in t.split("\n")} == {x for t in kept.values() for x in t.split("\n") if x}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(7)
    words = [letters(rng, 4).replace(" ", "x") for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "a b c", "A  b\tc"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(6):
            base[rng.randrange(400)] = rng.choice(words)  # each copy is edited once more than the last
            texts.append(" ".join(base))
    codes = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            group[i] = min(group[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, group))}
    assert len(set(group)) < len(texts) - 10


def test_tree_finds_all_codes_within_the_radius():
    rng = random.Random(1)
    codes = list({rng.getrandbits(8) for _ in range(120)})
    tree = simhash.BKTree()
    assert list(tree.near(5, 2)) == []
    for c in codes:
        tree.add(c)
    for q in range(256):
        assert sorted(tree.near(q, 2)) == sorted(c for c in codes if (c ^ q).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 300)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (3, 2), (2, 3)]
    rng = random.Random(2)
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 301)} | {7: 7} | {i: 7 for i in range(1000, 1100)} | {2: 2, 3: 2}


@pytest.mark.parametrize("operator", [remove_repeated_spans, line_windows.remove_repeated_passages, simhash.near_duplicates])
def test_empty_tables_repeated_rows_and_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a\nb\nc", "s", "x"), (None, None, None, None), (1, "a\nb\nc", "s", "x"), (1, "a\nb\nc", "s", "x")]
    out = operator(spark.createDataFrame(rows, DOCS))
    assert out.where(F.col("doc_id").isNull()).count() == 2 and out.where("doc_id = 1").count() == 2
