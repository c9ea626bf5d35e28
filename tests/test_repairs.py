"""Rows made up for cases that the tables don't hold, each worked out by hand."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilim.functions.dates import deadline_at, hours_between
from kilim.operators.quantiles import weighted_quantiles
from kilim.plans import catalogue, ledger, planning
from kilim.session import shared_root
from kilim.sources.tables import SCHEMAS, read_table
from kilim.streaming import jobs


@pytest.fixture
def conf(spark):
    """Sets session settings and puts the old ones back."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def rows(spark, table, *given):
    """Rows of a raw table; columns not given are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(g.get(c) for c in schema.fieldNames()) for g in given], schema)


def test_quantiles_do_not_depend_on_reused_exchanges(spark, conf):
    conf("spark.sql.exchange.reuse", "false")
    df = spark.range(200_000).select((F.xxhash64("id") % 10**9).cast("double").alias("v"))
    got = weighted_quantiles(df, "v", None, [1 / 3, 2 / 3]).first()
    assert list(got) == pytest.approx(list(df.agg(*(F.percentile("v", F.lit(p)) for p in (1 / 3, 2 / 3))).first()), rel=1e-12)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_free_hours_follow_the_wall_clock(spark, conf, zone):
    """Clocks in Berlin went forward on the night after 2025-03-29."""
    conf("spark.sql.session.timeZone", zone)
    df = spark.sql("select timestamp '2025-03-29 21:00:00' as a, date '2025-03-29' as d")
    assert df.select(hours_between("a", deadline_at("d"))).first()[0] == 12.0


def test_pieces_count_when_a_length_is_zero(spark):
    lines = [{"line_no": i, "period": "2024-05-01 00:00:00", "item": "x", "size": s, "pieces": 4.0, "metres": "3,0"} for i, s in enumerate(["200X0", "100X150"])]
    got = ledger.clean_lines(rows(spark, "sales_ledger", *lines)).select("line_no", "quantity").collect()
    assert dict(map(tuple, got)) == {0: 4.0, 1: 2.0}


def test_the_shared_folder_must_be_set():
    class Session:
        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session)


def test_a_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "sales_ledger")
    lines.repartition(3).write.parquet(str(tmp_path / "sales_ledger.parquet"))
    got = jobs.incremental_ledger_ingest(spark, str(tmp_path))
    assert got.count() == jobs.incremental_ledger_ingest(spark, sf0001).count() > 0
    shutil.rmtree(tmp_path / "sales_ledger.parquet")


def test_workbooks_give_back_the_ledger(spark, sf001):
    got = ledger.sales_workbook_ingest(spark, sf001)
    n, known, first = got.agg(F.count("*"), F.count_if(F.col("n_ledger_lines") > 0), F.min("sheet_row")).first()
    assert n > 0 and first == 5 and known > 0.97 * n
    assert got.where("period rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9:]{8}$'").count() > 0.5 * n
    files = spark.createDataFrame([("broken.xlsx", bytearray(b"no workbook"))], SCHEMAS["sales_workbooks"])
    assert ledger.stored_workbooks(files, ledger.REPORT_COLUMNS, 3).count() == 0


def loom_tables(spark, base):
    """Two daily workbooks of one plant: program a is woven by the second day, b is still pending."""
    one, two = "P-LoomAlloc202503010900_.xlsx", "P-LoomAlloc202503020900_.xlsx"
    program = lambda f, i, p, h, m="T02": {"source_file": f, "row_seq": i, "machine": m, "program": p, "hours": h, "fabric_cm": 10.0}
    rows(
        spark, "loom_programs", program(one, 1, "a", 3.0), program(one, 2, "b", 1.0), program(one, 3, "c", None), program(one, 4, "c", -1.0),
        program(one, 5, "z", None, "T03"), program(two, 1, "b", 2.0),
    ).write.parquet(f"{base}/loom_programs.parquet")
    rows(spark, "loom_queue", {"source_file": one, "row_seq": 1, "machine": "T02", "queue_end": "02.03.2025 04:00"}).write.parquet(f"{base}/loom_queue.parquet")
    return one, two


def test_unusable_rows_are_listed_beside_the_plan(spark, tmp_path):
    one, _ = loom_tables(spark, tmp_path)
    got = {r.machine: r for r in planning.plan_production_partial_hours(spark, str(tmp_path)).collect()}
    assert set(got) == {"T02", "T03"} and (got["T02"].allocated_hours, got["T02"].n_unusable, got["T02"].unusable_programs) == (4.0, 2, ["c", "c"])
    assert got["T03"].covered is None and str(got["T03"].snapshot_date) == "2025-03-01" and got["T03"].unusable_programs == ["z"]


def test_woven_programs_are_gone_from_the_next_workbook(spark, tmp_path):
    one, two = loom_tables(spark, tmp_path)
    assert [tuple(r) for r in planning.plan_execution_check(spark, str(tmp_path)).collect()] == [(one, "T02", two, 2, 1, 4.0, 3.0, 75.0)]


def test_price_history_and_changes_of_a_small_catalogue(spark, tmp_path):
    """One item changes its price, one goes, one comes."""
    import datetime as dt

    item = lambda d, code, price: {"export_file": f"catalogue_{d}.csv", "export_date": dt.date.fromisoformat(d), "item_code": code, "item_name": code, "list_price": price, "status": "active"}
    a, b = "2024-07-31", "2024-08-31"
    rows(spark, "catalogue_exports", item(a, "IT1", 5.0), item(a, "IT2", 1.0), item(b, "IT1", 6.0), item(b, "IT3", 2.0)).write.parquet(f"{tmp_path}/catalogue_exports.parquet")
    got = {(r.item_key, r.change, r.column_name, r.old_value, r.new_value) for r in catalogue.catalogue_changes(spark, str(tmp_path)).collect()}
    assert {("IT1", "changed", "list_price", "5.00", "6.00"), ("IT2", "removed", None, None, None), ("IT3", "added", None, None, None)} <= got
    history = catalogue.catalogue_price_history(spark, str(tmp_path)).collect()
    assert len(history) == 1 and history[0].item_key == "IT1"
