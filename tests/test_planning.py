"""Loom planning on a hand-worked workbook, and the exact cover against brute force."""

import itertools
import random

import pytest

from kilim.operators.cover import best_cover
from kilim.plans.planning import area_kpi, build_plan, rounded_kpi, rounded_plan
from kilim.sources.tables import LOOM_PROGRAMS, LOOM_QUEUE

FILE = "P1-LoomAlloc202505230900_.xlsx"


@pytest.fixture(scope="module")
def golden(spark):
    progs = [
        ("T01", "A", 1.0, None, "400", None), ("T01", "B", 2.0, 0.0, "400", None),
        ("T01", "C", 5.0, 20.0, "200x180", (900.0, 800.0, None)), ("T01", "D", 4.0, 20.0, "380", None),
        ("T01", "E", 3.0, 20.0, "380", None), ("T01", "F", 2.0, 20.0, "100x100x180", (1000.0, 900.0, 700.0)),
        ("T01", "G", 7.0, 40.0, "360", None),
    ] + [("T02", f"K{i}", 1.0, 0.0, "400", None) for i in range(1, 9)] + [
        ("T06", "H", 4.0, 10.0, "90x90x90x90", None), ("T01", "X", -1.0, 0.0, "400", None),
        ("T36", "Y", 1.0, 0.0, "400", None),
    ]
    rows = []
    for seq, (m, p, h, fab, path, lanes) in enumerate(progs, start=1):
        l1, l2, l3 = lanes or (None, None, None)
        rows.append((FILE, seq, m, p, h, fab, path, 400.0, 1000.0, l1, l2, l3, None))
    programs = spark.createDataFrame(rows, LOOM_PROGRAMS)
    q = [("T01", "23.05.2025 23:00"), ("T02", "24.05.2025 02:00"), ("T03", " 24.05.2025 09:00"), ("T04", None),
         ("T05", "24.5.2025 4:00:00"), ("T06", "23.05.2025 13:00"), ("T01", "20.05.2025 01:00")]
    queue = spark.createDataFrame([(FILE, i + 1, m, e, None, None) for i, (m, e) in enumerate(q)], LOOM_QUEUE)
    return programs, build_plan(programs, queue)


def test_golden_plan(golden):
    _, p = golden
    plan = {r.machine: r for r in rounded_plan(p["plan"]).collect()}
    assert sorted(plan) == ["T01", "T02", "T05", "T06"]
    t1 = plan["T01"]
    assert (t1.free_hours, t1.allocated_hours, t1.n_programs, t1.programs, t1.covered) == (10.0, 10.0, 4, ["A", "B", "F", "C"], True)
    assert (plan["T02"].free_hours, plan["T02"].allocated_hours, plan["T02"].programs, plan["T02"].covered) == (7.0, 0.0, [], False)
    assert (plan["T05"].free_hours, plan["T05"].allocated_hours, plan["T05"].n_programs) == (5.0, 0.0, 0)
    assert (plan["T06"].free_hours, plan["T06"].allocated_hours, plan["T06"].programs) == (20.0, 4.0, ["H"])


def test_golden_assignments_and_cover(golden):
    _, p = golden
    a = {r.program: (r.selection, r.position) for r in p["assignments"].where("machine = 'T01'").collect()}
    assert a == {"A": ("whole", 1), "B": ("whole", 2), "F": ("boundary", 3), "C": ("boundary", 4)}
    cover = {r.machine: r for r in p["cover"].collect()}
    assert cover["T01"].chosen == [3, 6] and cover["T01"].need == 7.0
    assert cover["T02"].chosen == [] and not cover["T02"].covered


def test_golden_kpi(golden):
    programs, p = golden
    k = {r.machine: r for r in rounded_kpi(p["kpi"]).collect()}
    assert sorted(r.machine for r in area_kpi(programs, p["assignments"]).collect()) == sorted(k)
    assert sorted(k) == ["T01", "T06"]
    assert (k["T01"].gross_m2, k["T01"].fabric_m2, k["T01"].fabric_pct) == (120.0, 4.07, 3.39)
    assert (k["T06"].gross_m2, k["T06"].fabric_m2, k["T06"].fabric_pct) == (40.0, None, None)


def brute(w, ids, need, cap=6):
    best = None
    for k in range(1, cap + 1):
        for comb in itertools.combinations(range(len(w)), k):
            t = sum(w[i] for i in comb)
            if t >= need:
                key = (t, k, tuple(sorted(ids[i] for i in comb)))
                best = key if best is None or key < best else best
    return (0.0, []) if best is None else (best[0], list(best[2]))


def test_cover_matches_brute_force():
    rnd = random.Random(11)
    for _ in range(400):
        n = rnd.randint(0, 10)
        w = [rnd.randint(0, 12) / 4 for _ in range(n)]
        ids = rnd.sample(range(1, 200), n)
        need = rnd.randint(1, 40) / 4 + rnd.choice([0, 0.1])
        assert best_cover(w, ids, need) == brute(w, ids, need)


def pandas_plan(programs, queue):
    """Independent per-loom loop over plain Python, for comparison with the Spark plan."""
    import datetime as dt

    import pandas as pd

    listed = {f"T{i:02d}" for i in range(1, 36)}
    out = {}
    q = queue[queue.machine.isin(listed)].sort_values("row_seq").groupby(["source_file", "machine"]).head(1)
    for r in q.itertuples():
        day = dt.datetime.strptime(r.source_file.split("LoomAlloc")[1][:8], "%Y%m%d")
        deadline = day + dt.timedelta(days=1, hours=9)
        end = None
        if r.queue_end is not None:
            for fmt in ("%d.%m.%Y %H:%M:%S", "%d.%m.%Y %H:%M"):
                try:
                    end = dt.datetime.strptime(r.queue_end.strip(), fmt)
                    break
                except ValueError:
                    pass
        if end is None:
            continue
        free = (deadline - end).total_seconds() / 3600
        if free <= 0:
            continue
        c = programs[(programs.source_file == r.source_file) & (programs.machine == r.machine) & (programs.hours >= 0)].copy()
        c["tier"] = c.fabric_cm.fillna(0.0)
        chosen, need = [], free
        for tier, g in c.groupby("tier", sort=True):
            if g.hours.sum() < need:
                chosen += list(g.itertuples())
                need -= g.hours.sum()
                continue
            total, ids = brute(list(g.hours), list(g.row_seq), need)
            chosen += [x for x in g.itertuples() if x.row_seq in ids]
            break
        chosen.sort(key=lambda x: (x.hours, x.tier, x.row_seq))
        alloc = sum(x.hours for x in chosen)
        out[(r.source_file, r.machine)] = (round(free, 2), round(alloc, 2), [x.program for x in chosen], alloc >= free)
    return out


def test_plan_matches_independent_loop(spark, sf001):
    import os

    import pandas as pd

    programs = pd.read_parquet(os.path.join(sf001, "loom_programs.parquet"))
    queue = pd.read_parquet(os.path.join(sf001, "loom_queue.parquet"))
    want = pandas_plan(programs, queue)
    from kilim.plans.planning import plan_production

    got = {(r.source_file, r.machine): (r.free_hours, r.allocated_hours, r.programs, r.covered)
           for r in plan_production(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == pytest.approx(w[0]) and g[1] == pytest.approx(w[1]) and g[2] == w[2] and g[3] == w[3], (k, g, w)
