"""Streaming and merge jobs: arrival in pieces, restarts, replays; results equal the batch jobs."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kilim.plans.catalogue import clean_catalogue, current_master
from kilim.plans.ledger import CLEAN_COLUMNS, clean_lines, monthly_item_sales, rejected_lines
from kilim.plans.orders import enrich
from kilim.plans.planning import build_plan, rounded_plan
from kilim.sources.tables import read_table, table_path
from kilim.streaming import jobs, merges
from kilim.streaming.commit_log import committed
from tests.conftest import assert_same_rows


def land(src_file, folder, name, pieces, order=None):
    """Split a table into ``pieces`` files (by row position, or grouped by ``order``) in ``folder``."""
    t = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    if order:
        keys = sorted(set(t.column(order).to_pylist()))
        groups = [keys[i::pieces] for i in range(pieces)]
        parts = [t.filter(pc.is_in(t.column(order), value_set=pa.array(g, type=pa.string()))) for g in groups if g]
    else:
        step = -(-t.num_rows // pieces)
        parts = [t.slice(i * step, step) for i in range(pieces)]
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, p))
    return paths


def write_parts(parts):
    for path, p in parts:
        pq.write_table(p, path)


def test_ledger_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")
    parts = land(table_path(sf0001, "sales_ledger"), landing, "sales_ledger", 3)
    write_parts(parts[:2])
    jobs._run(jobs.start_ledger_ingest(spark, landing, os.path.join(work, "out"), max_files=1), True)
    write_parts(parts[2:])
    jobs._run(jobs.start_ledger_ingest(spark, landing, os.path.join(work, "out"), max_files=1), True)
    jobs._run(jobs.start_ledger_ingest(spark, landing, os.path.join(work, "out")), True)  # nothing new
    ledger = read_table(spark, sf0001, "sales_ledger")
    got = jobs.read_ingested(spark, os.path.join(work, "out"))
    assert got.count() == got.select("line_no").distinct().count()
    assert_same_rows(got, clean_lines(ledger).select(*CLEAN_COLUMNS))
    assert_same_rows(jobs.read_ingested(spark, os.path.join(work, "out"), "rejected_lines"), rejected_lines(ledger))


def test_order_enrichment_stream_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="orders-")
    landing = os.path.join(work, "landing")
    parts = land(table_path(sf0001, "store_orders"), landing, "store_orders", 4)
    write_parts(parts[:1])
    jobs._run(jobs.start_order_enrichment(spark, landing, os.path.join(work, "out"), max_files=1), True)
    write_parts(parts[1:])
    jobs._run(jobs.start_order_enrichment(spark, landing, os.path.join(work, "out"), max_files=2), True)
    assert len(committed(spark, os.path.join(work, "out"))) >= 3
    got = jobs.current_enriched_orders(spark, os.path.join(work, "out"))
    assert_same_rows(got, enrich(read_table(spark, sf0001, "store_orders")))


def test_plan_stream_in_any_order_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="plans-")
    landing = os.path.join(work, "landing")
    progs = land(table_path(sf001, "loom_programs"), landing, "loom_programs", 3, order="source_file")
    queue = land(table_path(sf001, "loom_queue"), landing, "loom_queue", 3, order="source_file")
    # Queue sheets of later workbooks arrive before their programs, and the other way round.
    write_parts(queue[2:] + progs[:1])
    jobs._run(jobs.start_workbook_planning(spark, landing, os.path.join(work, "out"), max_files=1), True)
    write_parts(progs[1:] + queue[:2])
    jobs._run(jobs.start_workbook_planning(spark, landing, os.path.join(work, "out"), max_files=1), True)
    got = jobs.read_streamed_plans(spark, os.path.join(work, "out"))
    want = rounded_plan(build_plan(read_table(spark, sf001, "loom_programs"), read_table(spark, sf001, "loom_queue"))["plan"])
    assert_same_rows(got, want)


def test_catalogue_merge_is_idempotent_and_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="master-")
    clean = clean_catalogue(read_table(spark, sf0001, "catalogue_exports"))
    dates = [str(r.export_date) for r in clean.select("export_date").distinct().orderBy("export_date").collect()]
    for d in dates[:3]:
        assert merges.merge_export(spark, root, clean.where(F.col("export_date") == d), d)
    assert not merges.merge_export(spark, root, clean.where(F.col("export_date") == dates[2]), dates[2])
    final = merges.merge_all_exports(spark, read_table(spark, sf0001, "catalogue_exports"), root)  # resumes with the fourth export
    assert_same_rows(final, current_master(clean))


def test_ledger_upsert_replay_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="upsert-")
    ledger = read_table(spark, sf0001, "sales_ledger")
    batches = merges.line_batches(ledger, 3)
    lo, hi = batches[0]
    merges.merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(lo, hi)))
    first = merges.read_monthly_sales(spark, root).collect()
    assert not merges.merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(lo, hi)))
    assert_same_rows(merges.read_monthly_sales(spark, root), first)
    with pytest.raises(ValueError):
        merges.merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(hi, hi + 5)))
    for lo, hi in batches[1:]:
        merges.merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(lo, hi)))
    assert_same_rows(merges.read_monthly_sales(spark, root), monthly_item_sales(clean_lines(ledger)))


def test_ledger_upsert_reads_few_sums_after_many_batches(spark, sf0001, monkeypatch):
    monkeypatch.setattr(merges, "FAN_IN", 2)
    root = tempfile.mkdtemp(prefix="levels-")
    assert merges.read_monthly_sales(spark, root).collect() == []
    ledger = read_table(spark, sf0001, "sales_ledger")
    for n, (lo, hi) in enumerate(merges.line_batches(ledger, 7), 1):
        assert merges.merge_ledger_batch(spark, root, ledger.where(F.col("line_no").between(lo, hi)))
        if n in (4, 7):
            so_far = ledger.where(F.col("line_no") <= hi)
            assert_same_rows(merges.read_monthly_sales(spark, root), monthly_item_sales(clean_lines(so_far)))
    assert merges._live_sums(7) == [(2, 0), (1, 2), (0, 6)]


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 64, 583])
def test_stored_sums_hold_every_batch_once(n):
    held = [b for level, i in merges._live_sums(n) for b in range(i * 8**level, (i + 1) * 8**level)]
    assert held == list(range(n)) and len(merges._live_sums(n)) <= 7 * 4
