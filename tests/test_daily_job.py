"""Laws of the stored daily job on a small made-up feed: conservation, reruns, resumption and the gate."""

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from berth.operators.quality import QualityGateError
from berth.plans import jobs
from berth.plans.daily import StopRequested, Warehouse
from berth.sources.store import shared_folder
from tests.feed import TARIFF, landed, snapshot

GOOD = "2026-03-0{} 10:00:00"


def _feed(spark):
    # Made-up lines: two containers over three daily files, with a duplicate, a bad line and a late copy.
    day = {
        "in/events_2026-03-01.csv": [
            ("EV1", "QNTU5310041", "DISC", "2026-03-01 06:40:00", "P1", "BK1", "V1"),
            ("EV2", "QNTU5310042", "DISC", "2026-03-01 11:00:00", "P1", "BK2", None),
            ("EV2", "QNTU5310042", "DISC", "2026-03-01 11:00:00", "P1", "BK2", None),
        ],
        "in/events_2026-03-02.csv": [
            ("EV3", "QNTU5310041", "GTOT", "2026-03-02 09:00:00", "P1", "BK1", None),
            ("EV4", "", "GTOT", "2026-03-02 09:00:00", "P1", "BK2", None),
            ("EV1", "QNTU5310041", "DISC", "2026-03-01 06:40:00", "P1", "BK1", "V1"),
        ],
        "in/events_2026-03-05.csv": [
            ("EV5", "QNTU5310041", "GTIN", "2026-03-04 09:00:00", "P9", "BK1", None),
            ("EV6", "QNTU5310042", "GTIN", "2026-03-05 09:00:00", "P1", "BK2", None),
        ],
        "in/events_2026-03-05.csv.tmp": [("EV7", "QNTU5310042", "GTOT", "2026-03-05 09:00:00", "P1", "BK2", None)],
    }
    return landed(spark, day)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    _feed(spark).write.parquet(f"{folder}/terminal_events.parquet")
    tables = {
        "ports": [("p1", "Port One", "aa")],
        "shippers": [("C1", "Shipper One", "Retail")],
        "vessels": [("VS1", "MV One", "1234567")],
        "containers": [("QNTU5310041", "40DC", "LEASED", "2024-11-20"), ("QNTU5310042", "40RF", "OWN", "2025-02-03")],
        "container_changes": [],
        "voyages": [("V1", "VS1", "P0", "P1", "2026-02-20 10:00:00", "2026-03-01 08:00:00")],
        "shipments": [("BK1", "C1", "QNTU5310041", "V1", "P0", "P1")],
        "tariff_tiers": TARIFF,
    }
    for t, rows in tables.items():
        snapshot(spark, t, rows).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _counts(wh):
    return {t: (wh.table(t).count() if wh.table(t) is not None else 0)
            for t in ("raw_events", "staged_events", "rejected_events", "event_fact", "dd_charges")}


def test_daily_load_laws_and_rerun(spark, source):
    root = shared_folder(spark, "test")
    wh = Warehouse(spark, root, source)
    charges = wh.daily_load(as_of=_dt.date(2026, 3, 10))
    c = _counts(wh)
    assert c["raw_events"] == 8
    assert c["raw_events"] == c["staged_events"] + c["rejected_events"]
    assert c["staged_events"] == c["event_fact"]
    first = sorted(tuple(r) for r in charges.drop("version_from").collect())
    again = Warehouse(spark, root, source)
    second = sorted(tuple(r) for r in again.daily_load(as_of=_dt.date(2026, 3, 10)).drop("version_from").collect())
    assert _counts(again) == c and second == first
    log = again.table("run_log").filter(F.col("run_id") == again.run_id)
    staged = log.filter("step_name = 'stage_events'").first()
    assert staged["rows_read"] == 0 and staged["status"] == "success"
    results = again.table("check_results").filter(F.col("dq_run_id") == again.run_id)
    assert results.count() == 14
    assert results.filter("severity = 'error' AND status = 'fail'").count() == 0


def test_resume_after_stop(spark, source):
    root = shared_folder(spark, "test")
    with pytest.raises(StopRequested):
        Warehouse(spark, root, source).daily_load(stop_after="stage_events")
    wh = Warehouse(spark, root, source)
    resumed = sorted(tuple(r) for r in wh.daily_load(as_of=_dt.date(2026, 3, 10)).drop("version_from").collect())
    fresh = Warehouse(spark, shared_folder(spark, "test"), source)
    once = sorted(tuple(r) for r in fresh.daily_load(as_of=_dt.date(2026, 3, 10)).drop("version_from").collect())
    assert resumed == once
    assert _counts(wh)["staged_events"] == _counts(fresh)["staged_events"]
    failed = wh.table("run_log").filter("status = 'failed'").select("step_name").collect()
    assert [r[0] for r in failed] == ["stage_events"]


def test_deleted_fact_row_trips_gate(spark, source):
    root = shared_folder(spark, "test")
    wh = Warehouse(spark, root, source)
    wh.daily_load()
    fact = wh.table("event_fact")
    wh.store.replace("event_fact", fact.filter(F.col("event_id") != "EV1"), wh.run_id)
    again = Warehouse(spark, root, source)
    again._begin()
    with pytest.raises(QualityGateError):
        again.reprice()
    rows = {r["check_name"]: r for r in again.table("check_results").filter(F.col("dq_run_id") == again.run_id).collect()}
    assert rows["staging = warehouse fact"]["failed_rows"] == 1 and rows["staging = warehouse fact"]["status"] == "fail"
    assert rows["raw = staging + rejected"]["status"] == "pass"
    assert again.table("run_log").filter(F.col("run_id") == again.run_id).filter("step_name = 'publish'").count() == 0



@pytest.fixture(scope="module")
def open_source(spark, tmp_path_factory):
    """Made-up feed with one closed cycle and one open demurrage clock that starts on 03-05."""
    folder = str(tmp_path_factory.mktemp("open_source"))
    landed(spark, {
        "in/events_2026-03-05.csv": [
            ("EV1", "QNTU5310041", "DISC", "2026-03-01 06:40:00", "P1", "BK1", None),
            ("EV2", "QNTU5310041", "GTOT", "2026-03-02 09:00:00", "P1", "BK1", None),
            ("EV3", "QNTU5310041", "GTIN", "2026-03-04 09:00:00", "P1", "BK1", None),
            ("EV4", "QNTU5310042", "DISC", "2026-03-05 11:00:00", "P1", "BK2", None),
        ],
    }).write.parquet(f"{folder}/terminal_events.parquet")
    tables = {
        "ports": [("P1", "Port One", "AA")], "shippers": [("C1", "Shipper One", "Retail")],
        "vessels": [("VS1", "MV One", "1234567")],
        "containers": [("QNTU5310041", "40DC", "LEASED", "2024-11-20"), ("QNTU5310042", "40RF", "OWN", "2025-02-03")],
        "container_changes": [], "voyages": [("V1", "VS1", "P0", "P1", "2026-02-20 10:00:00", "2026-03-01 08:00:00")],
        "shipments": [("BK1", "C1", "QNTU5310041", "V1", "P0", "P1")],
        "tariff_tiers": TARIFF,
    }
    for t, rows in tables.items():
        snapshot(spark, t, rows).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_reprice_at_early_date_keeps_rows_without_gate(spark, open_source):
    root = shared_folder(spark, "test")
    Warehouse(spark, root, open_source).daily_load()
    wh = Warehouse(spark, root, open_source)
    wh._begin()
    early = _dt.date(2026, 3, 1)
    rows = {(r["container_no"], r["charge_type"]): r for r in wh.reprice_at(early).collect()}
    assert set(rows) == {("QNTU5310041", "DEMURRAGE"), ("QNTU5310041", "DETENTION"), ("QNTU5310042", "DEMURRAGE")}
    # Closed clocks keep their real end even when it falls after the date.
    det = rows[("QNTU5310041", "DETENTION")]
    assert det["charge_days"] == 3 and not det["is_open"]
    # The open clock starts after the date: days 03-01 - 03-05 + 1 = -3, kept and charged nothing.
    late = rows[("QNTU5310042", "DEMURRAGE")]
    assert late["is_open"] and late["charge_days"] == -3 and late["charge_usd"] == 0
    assert all(r["as_of_date"] == early for r in rows.values())
    log = wh.table("run_log").filter(F.col("run_id") == wh.run_id).select("step_name", "status").collect()
    assert [tuple(r) for r in log] == [("calculate_charges", "success")]
    assert wh.table("check_results").filter(F.col("dq_run_id") == wh.run_id).count() == 0


def _add_file(spark, folder, day, event):
    # An invented extra delivery with a single line.
    late = _dt.datetime(2026, 7, 3, 2, 0)
    landed(spark, {f"in/events_2026-03-{day}.csv": [event]}, late).write.mode("append").parquet(f"{folder}/terminal_events.parquet")


def _own_source(spark, source, tmp_path):
    import shutil

    folder = str(tmp_path / "source")
    shutil.copytree(source, folder)
    return folder


def test_every_public_run_takes_a_new_id_and_strands_no_line(spark, source, tmp_path):
    folder = _own_source(spark, source, tmp_path)
    root = shared_folder(spark, "test")
    wh = Warehouse(spark, root, folder)
    wh.daily_load()
    first = wh.run_id
    _add_file(spark, folder, "06", ("EV8", "QNTU5310041", "LOAD", "2026-03-06 09:00:00", "P1", "BK9", None))
    wh.daily_load()
    assert wh.run_id > first
    _add_file(spark, folder, "07", ("EV9", "QNTU5310042", "LOAD", "2026-03-07 09:00:00", "P1", "BK9", None))
    Warehouse(spark, root, folder).load_event_files()
    Warehouse(spark, root, folder).run_transform()
    wh = Warehouse(spark, root, folder)
    counts = _counts(wh)
    assert counts["raw_events"] == 10 == counts["staged_events"] + counts["rejected_events"]
    assert {"EV8", "EV9"} <= {r.event_id for r in wh.table("event_fact").collect()}
    assert wh.table("check_results").groupBy("dq_run_id").count().filter("count <> 14").count() == 0


def test_reports_read_the_stored_warehouse(spark, source, tmp_path):
    folder = _own_source(spark, source, tmp_path)
    wh = Warehouse(spark, shared_folder(spark, "test"), folder)
    charges = wh.daily_load()
    reports = [
        jobs.top_customers_by_port, jobs.idle_time_by_port, jobs.impossible_sequences, jobs.exposure_mart, jobs.date_mart, jobs.exposure_kpis,
        jobs.exposure_by_month, jobs.monthly_measures, jobs.measures_by_slice, jobs.quarantine_summary, jobs.reject_summary, jobs.late_arrivals,
    ]
    expected = [sorted(map(repr, report(spark, folder).collect())) for report in reports]
    # A file that has landed but is not loaded is not seen.
    _add_file(spark, folder, "06", ("EV8", "QNTU5310041", "LOAD", "2026-03-06 09:00:00", "P1", "BK9", None))
    assert [sorted(map(repr, report(spark, wh).collect())) for report in reports] == expected
    total = sum(r.charge_usd for r in charges.collect())
    first = {r.report: (r.row_count, r.total_usd) for r in jobs.refresh_reports(wh).collect()}
    assert first["exposure_mart"] == (charges.count(), total) and first["latest_checks"] == (14, None) and first["date_mart"] == (31, None)
    assert {r.report: (r.row_count, r.total_usd) for r in jobs.refresh_reports(wh).collect()} == first
