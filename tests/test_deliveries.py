"""Deliveries in pieces, CSV folders and late container changes on small invented feeds."""

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from berth.operators import facts
from berth.operators.dimensions import SurrogateKeyCollision
from berth.plans import audit
from berth.plans.daily import StopRequested, Warehouse
from berth.schemas import EVENT_FIELDS
from berth.sources.store import shared_folder
from berth.sources.tables import SNAPSHOT_COLUMNS, read_snapshot
from tests.feed import RECEIVED, TARIFF, landed, snapshot

AS_OF = _dt.date(2026, 4, 20)
BOX, OTHER = "KLWU7702418", "KLWU7702423"
MASTER = {
    "ports": [("SEGOT", 'Port "One", north', "SE")],
    "shippers": [("C7", "Line one\nline two", "Retail")],
    "vessels": [("VS1", "MV Linnea", "7654321")],
    "containers": [(BOX, "40DC", "OWN", "2025-02-11"), (OTHER, "40RF", "LEASED", "2025-02-11")],
    "container_changes": [(BOX, "40DC", "LEASED", "2026-04-06"), (OTHER, "40RF", "OWN", "2027-01-01")],
    "voyages": [("V1", "VS1", "NLRTM", "SEGOT", "2026-03-20 10:00:00", "2026-04-02 08:00:00")],
    "shipments": [("BK1", "C7", BOX, "V1", "NLRTM", "SEGOT")],
    "tariff_tiers": TARIFF,
}
DISCHARGED = ("EV1", BOX, "DISC", "2026-04-03 05:20:00", "SEGOT", "BK1", "V1")
GATED_OUT = ("EV2", BOX, "GTOT", "2026-04-06 00:00:00", "SEGOT", "BK1", None)
RETURNED = ("EV3", BOX, "GTIN", "2026-04-11 17:45:00", "SEGOT", "BK1", None)


def _master(spark, without=()):
    return {t: snapshot(spark, t, [] if t in without else rows) for t, rows in MASTER.items()}


def _ids(wh, table):
    return sorted(r[0] for r in wh.table(table).select("event_id").collect())


def test_daily_job_loads_the_rest_of_a_delivery(spark):
    delivery = landed(spark, {"in/events_2026-04-11.csv": [DISCHARGED, GATED_OUT, RETURNED, ("EV4", *RETURNED[1:])]})
    later = landed(spark, {"in/events_2026-04-11.csv": [("EV9", *RETURNED[1:])]}, RECEIVED + _dt.timedelta(days=3))
    root = shared_folder(spark, "test")
    for lines in (delivery.filter("line_no in (1, 4)"), delivery, delivery.unionByName(later)):
        wh = Warehouse(spark, root, "", snapshots=_master(spark), landed=lines)
        wh.daily_load(as_of=AS_OF)
    assert _ids(wh, "raw_events") == _ids(wh, "event_fact") == ["EV1", "EV2", "EV3", "EV4"]
    assert [(r.source_file, r.row_count) for r in wh.table("file_manifest").collect()] == [("in/events_2026-04-11.csv", 4)]


def _csv(rows):
    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"' if any(c in value for c in '",\n') else value
    return "".join(",".join(map(field, row)) + "\n" for row in rows)


def test_daily_job_from_a_csv_folder(spark, tmp_path):
    (tmp_path / "gate" / "north").mkdir(parents=True)
    odd_port = ("EV5", BOX, "LOAD", "2026-04-12 09:00:00", 'a "quoted",\nbroken port', "BK1", None)
    files = {
        "gate/events_2026-04-03.csv": [DISCHARGED, odd_port, DISCHARGED, GATED_OUT],
        "gate/north/events_2026-04-11.csv": [RETURNED],
        "gate/events_2026-04-12.csv": [],
        "gate/events_latest.csv": [RETURNED],
    }
    for name, rows in files.items():
        (tmp_path / name).write_text(_csv([EVENT_FIELDS, *rows]))
    for table, rows in MASTER.items():
        (tmp_path / f"{table}.csv").write_text(_csv([SNAPSHOT_COLUMNS[table], *rows]))
    assert read_snapshot(spark, str(tmp_path), "shippers").first()["customer_name"] == "Line one\nline two"
    root = shared_folder(spark, "test")
    for _ in range(2):
        wh = Warehouse(spark, root, str(tmp_path))
        wh.daily_load(as_of=AS_OF)
        found = audit.file_outcomes(wh.table("file_manifest"), wh.table("staged_events"), wh.table("rejected_events"))
        assert sorted((r.source_file, r.rows_read, r.rows_staged, r.rows_rejected) for r in found.collect()) == [
            ("gate/events_2026-04-03.csv", 4, 3, 1), ("gate/events_2026-04-12.csv", 0, 0, 0), ("gate/north/events_2026-04-11.csv", 1, 1, 0)]
    lines = {r.line_no: r for r in wh.table("raw_events").filter(F.col("source_file").endswith("04-03.csv")).collect()}
    assert lines[2].port_code == odd_port[4] and lines[4].event_id == "EV2" and lines[4].voyage_no is None


def test_rebuild_points_facts_to_the_version_now_valid(spark):
    feed = landed(spark, {"in/events_2026-04-11.csv": [DISCHARGED, GATED_OUT, RETURNED, ("EV6", OTHER, "DISC", "2026-04-08 01:00:00", "SEGOT", "BK2", None)]})
    root = shared_folder(spark, "test")
    Warehouse(spark, root, "", snapshots=_master(spark, without=["container_changes"]), landed=feed).daily_load(as_of=AS_OF)
    wh = Warehouse(spark, root, "", snapshots=_master(spark), landed=feed)
    wh.daily_load(as_of=AS_OF)
    assert {r.version_from for r in wh.table("event_fact").collect()} == {_dt.date(2025, 2, 11)}
    # The change counts from midnight of its day, so the gate-out at that very moment belongs to the new version.
    moved = wh.rebuild_fact(as_of=AS_OF).orderBy("event_id").collect()
    assert [(r.event_id, r.stale_from, r.version_from, r.stale_owner_type, r.owner_type) for r in moved] == [
        (e, _dt.date(2025, 2, 11), _dt.date(2026, 4, 6), "OWN", "LEASED") for e in ("EV2", "EV3")]
    assert wh.table("event_fact").count() == 4
    assert wh.rebuild_fact(as_of=AS_OF).count() == 0


def test_outdated_versions_ignores_unknown_containers(spark):
    fact = spark.createDataFrame([("EV1", "UNKNOWN", None, _dt.datetime(2026, 4, 1), "40DC")], "event_id string, container_no string, version_from date, event_ts timestamp_ntz, container_type string")
    dim = spark.createDataFrame([("UNKNOWN", None, "UNKNOWN", "UNKNOWN")], "container_no string, valid_from date, owner_type string, container_type string")
    assert facts.outdated_versions(fact, fact, dim).count() == 0


def test_latest_delivery_replaces_a_loaded_file(spark):
    first, second = "in/events_2026-04-03.csv", "in/events_2026-04-11.csv"
    wrong = (*DISCHARGED[:3], "2026-04-04 05:20:00", *DISCHARGED[4:])
    loaded = landed(spark, {first: [wrong, ("EV7", *GATED_OUT[1:])], second: [GATED_OUT, RETURNED]})
    again = loaded.unionByName(landed(spark, {first: [DISCHARGED, ("EV6", "", *GATED_OUT[2:])]}, RECEIVED + _dt.timedelta(days=2)))
    root = shared_folder(spark, "test")

    def warehouse(lines, folder=root):
        return Warehouse(spark, folder, "", snapshots=_master(spark), landed=lines)

    warehouse(loaded).daily_load(as_of=AS_OF)
    assert warehouse(loaded).apply_redeliveries(AS_OF).isEmpty()
    changes = warehouse(again).apply_redeliveries(AS_OF).collect()
    assert {r.event_id: (r.change, r.event_ts_before, r.event_ts_after) for r in changes} == {
        "EV1": ("corrected", _dt.datetime(2026, 4, 4, 5, 20), _dt.datetime(2026, 4, 3, 5, 20)), "EV7": ("withdrawn", _dt.datetime(2026, 4, 6), None)}
    warehouse(again).daily_load(as_of=AS_OF)
    assert warehouse(again).apply_redeliveries(AS_OF).isEmpty()

    whole = warehouse(again.filter((F.col("source_file") != first) | (F.col("received_at") > RECEIVED + _dt.timedelta(days=1))), shared_folder(spark, "test"))
    whole.daily_load(as_of=AS_OF)
    for table in ("raw_events", "file_manifest", "staged_events", "rejected_events", "event_fact", "calendar_days", "quarantine", "dd_charges"):
        columns = [c for c in whole.table(table).columns if c not in ("batch_id", "stg_loaded_at", "rejected_at")]
        assert audit.row_differences(whole.table(table), warehouse(again).table(table), columns).isEmpty(), table


def test_facts_are_refused_while_two_versions_share_a_key(spark):
    wh = Warehouse(spark, shared_folder(spark, "test"), "", snapshots=_master(spark), landed=landed(spark, {"in/events_2026-04-03.csv": [DISCHARGED]}))
    with pytest.raises(StopRequested):
        wh.daily_load(as_of=AS_OF, stop_after="load_dimensions")
    wh.store.replace("dim_container", wh.table("dim_container").withColumn("container_sk", F.lit(5).cast("long")), wh.run_id)
    with pytest.raises(SurrogateKeyCollision):
        wh.load_event_fact()
    assert wh.table("event_fact") is None
