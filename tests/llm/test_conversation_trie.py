"""The prefix tree of conversations against a brute-force version, on chats made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from kilim.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, position string, name string"


def brute_force(chats):
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, ids in members.items():
        again = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += again
            leaves[node[:d]] += node not in children
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(chats[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        yield ids[0], len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def test_tree_equals_brute_force(spark):
    rng = random.Random(1)
    chats = {5: [], 70_000: [], 9: [("", "")]}
    long = [("user", f"é{i}") for i in range(300)]
    for c in range(100, 130):  # among them many that begin alike or are equal, with up to 300 turns
        own = rng.choice([1, 2, 3, 63, 64, 65, 127, 128, 200, 300])
        chats[c] = long[:own] + [("user", rng.choice("ab"))] * rng.choice([0, 0, 1, 2, 70])
    for c in range(65_530, 65_560):
        chats[c] = [(rng.choice(["user", "bot"]), rng.choice("ab")) for _ in range(rng.randint(1, 4))]
    step = {c: rng.choice([1, 50]) for c in chats}
    rows = [(c, step[c] * i - 7, role or None, text or None, "x", "y") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to no conversation", "x", "y")]
    ids = spark.createDataFrame([(c,) for c in [5, 70_000, 100, None]], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(chats), key=str)


def test_missing_and_equal_turn_numbers_and_empty_tables(spark):
    """Turns without a number come first; rows with one number are two turns."""
    rows = [(1, 3, "user", "c", "", ""), (1, None, "user", "a", "", ""), (1, 3, "bot", "b", "", ""), (2, 0, "user", "a", "", ""), (2, 0, "user", "a", "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    chats = {1: [("user", "a"), ("bot", "b"), ("user", "c")], 2: [("user", "a"), ("user", "a")]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == set(brute_force(chats))
    assert prefix_trie(turns.limit(0)).count() == 0
