"""The smallest cover against all subsets, with ties, and on tiers of many programs."""

import random
import time
from itertools import combinations

import pytest

from kilim.operators.cover import best_cover


def brute_force(weights, ids, need, most):
    found = [
        (sum(weights[i] for i in rows), k, sorted(ids[i] for i in rows))
        for k in range(1, most + 1)
        for rows in combinations(range(len(ids)), k)
        if sum(weights[i] for i in rows) >= need
    ]
    total, _, chosen = min(found, default=(0.0, 0, []))
    return total, chosen


@pytest.mark.parametrize("weight", [lambda r: r.randint(1, 12) / 4, lambda r: r.randint(1, 80) / 4, lambda r: r.randint(1, 2**20) / 2**30])
def test_cover_equals_brute_force(weight):
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 11)
        weights, ids = [weight(rng) for _ in range(n)], rng.sample(range(50), n)
        need = rng.choice([rng.random() * sum(weights), sum(weights[:3]), sum(weights)])
        most = rng.choice([1, 2, 6])
        assert best_cover(weights, ids, need, most) == brute_force(weights, ids, need, most)


def test_tenths_of_hours_are_exact():
    assert best_cover([0.1, 0.2, 0.7, 0.3], [4, 3, 2, 1], 0.3) == (0.3, [1])
    assert best_cover([0.1, 0.2, 0.7], [4, 3, 2], 1.0) == (1.0, [2, 3, 4])


def test_nothing_needed_or_nothing_to_choose_from():
    assert best_cover([1.0], [1], 0.0) == best_cover([], [], 1.0) == best_cover([-1.0, 0.0], [1, 2], 1.0) == (0.0, [])
    assert best_cover([1.0] * 9, list(range(9)), 6.5) == (0.0, [])


@pytest.mark.parametrize("unit", [4, 100])
def test_many_programs_take_little_time(unit):
    rng = random.Random(2)
    weights = [rng.randint(unit // 2, 20 * unit) / unit for _ in range(200)]
    begin = time.process_time()
    total, chosen = best_cover(weights, list(range(200)), 101.3)
    assert time.process_time() - begin < 1
    assert 101.3 <= total < 101.3 + 1.5 / unit + 0.25 and len(chosen) == 6 and total == pytest.approx(sum(weights[i] for i in chosen))
