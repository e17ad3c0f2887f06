"""Container history, type 1 upserts, calendar, point-in-time lookups and cycles."""

import datetime as _dt

from pyspark.sql import functions as F

from berth.operators import cleanse, cycles as cyc, dimensions as dims, facts
from tests.feed import snapshot
from tests.test_staging import shuffles_of

D = _dt.date


def _dim(spark, containers, changes, prior=None):
    c = cleanse.type_snapshot(snapshot(spark, "containers", containers), "containers")
    ch = cleanse.type_snapshot(snapshot(spark, "container_changes", changes), "container_changes")
    return dims.container_dimension(prior, c, ch)


def _versions(dim, box):
    return [(r["owner_type"], r["container_type"], r["valid_from"], r["valid_to"], r["is_current"])
            for r in dim.filter(F.col("container_no") == box).orderBy("valid_from").collect()]


def test_one_change_two_abutting_versions(spark):
    dim = _dim(spark, [("BRTU2000110", "40DC", "LEASED", "2025-03-10")], [("BRTU2000110", "40HC", "LEASED", "2026-05-17")])
    assert _versions(dim, "BRTU2000110") == [
        ("LEASED", "40DC", D(2025, 3, 10), D(2026, 5, 17), False), ("LEASED", "40HC", D(2026, 5, 17), None, True)]


def test_round_trip_noop_and_backdated(spark):
    dim = _dim(spark, [("QNTU8642092", "20DC", "OWN", "2025-06-01")], [
        ("QNTU8642092", "20DC", "LEASED", "2026-01-01"), ("QNTU8642092", "20DC", "LEASED", "2026-02-01"),
        ("QNTU8642092", "20DC", "OWN", "2026-03-01"), ("QNTU8642092", "40HC", "OWN", "2025-01-01"),
        ("QNTU8642092", "20DC", "OWN", "2025-06-01"), ("NOPE0000000", "20DC", "LEASED", "2026-01-01"),
    ])
    assert [v[:3] for v in _versions(dim, "QNTU8642092")] == [
        ("OWN", "20DC", D(2025, 6, 1)), ("LEASED", "20DC", D(2026, 1, 1)), ("OWN", "20DC", D(2026, 3, 1))]
    assert dim.filter(F.col("container_no") == "NOPE0000000").count() == 0
    assert dim.filter(F.col("container_sk") == -1).count() == 1


def test_rerun_applies_only_later_changes(spark):
    first = _dim(spark, [("QNTU8642093", "20DC", "OWN", "2025-01-01")], [("QNTU8642093", "20DC", "LEASED", "2026-02-01")])
    again = _dim(spark, [("QNTU8642093", "40HC", "OWN", "2025-01-01"), ("QNTU8642094", "20DC", "OWN", "2025-01-01")],
                 [("QNTU8642093", "20DC", "LEASED", "2026-02-01"), ("QNTU8642093", "20DC", "OWN", "2026-04-01")],
                 prior=first)
    assert [v[:3] for v in _versions(again, "QNTU8642093")] == [
        ("OWN", "20DC", D(2025, 1, 1)), ("LEASED", "20DC", D(2026, 2, 1)), ("OWN", "20DC", D(2026, 4, 1))]
    assert len(_versions(again, "QNTU8642094")) == 1
    keys = {r["container_sk"] for r in again.collect()}
    assert len(keys) == again.count()


def test_point_in_time_switches_at_midnight(spark):
    dim = _dim(spark, [("BRTU6300296", "40RF", "LEASED", "2025-07-12")], [("BRTU6300296", "40RF", "OWN", "2026-05-23")])
    ev = spark.createDataFrame([
        ("E1", "BRTU6300296", _dt.datetime(2026, 5, 23, 0, 0, 0)), ("E2", "BRTU6300296", _dt.datetime(2026, 5, 22, 23, 59, 59)),
        ("E3", "BRTU6300296", _dt.datetime(2024, 12, 31, 12, 0, 0)), ("E4", "OTHER", _dt.datetime(2026, 1, 1)),
    ], "event_id string, container_no string, event_ts timestamp_ntz")
    got = {r["event_id"]: r["version_from"] for r in facts.point_in_time_join(ev, dim).collect()}
    assert got == {"E1": D(2026, 5, 23), "E2": D(2025, 7, 12), "E3": None, "E4": None}


def test_small_lookup_tables_go_to_the_events(spark, tmp_path, monkeypatch):
    # One made-up event, stored first, as a plan over rows in memory looks different.
    event = ("E1", "BRTU6300296", "DISC", _dt.datetime(2026, 5, 23), "P1", "B1", "V1", "f", 1)
    kinds = "event_id string, container_no string, event_type string, event_ts timestamp_ntz, port_code string, booking_ref string, voyage_no string, source_file string, line_no int"
    spark.createDataFrame([event], kinds).write.parquet(str(tmp_path / "staged"))
    dim = _dim(spark, [("BRTU6300296", "40RF", "LEASED", "2025-07-12")], [])
    tables = [("P1", "port_code"), ("B1", "booking_ref", "C1", "customer_id"), ("C1", "customer_id"), ("V1", "voyage_no", "S1", "vessel_id"), ("S1", "vessel_id")]
    lookups = [spark.createDataFrame([t[::2]], [*t[1::2]]) for t in tables]
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = []
        for most in (facts.MOST_BROADCAST_ROWS, 0):
            monkeypatch.setattr(facts, "MOST_BROADCAST_ROWS", most)
            fact = facts.resolve_dimensions(spark.read.parquet(str(tmp_path / "staged")), dim, *lookups)
            found.append(shuffles_of(fact, "event_id"))
            row = fact.first()
            assert (row.version_from, row.port_code, row.customer_id, row.vessel_id) == (D(2025, 7, 12), "P1", "C1", "S1")
    finally:
        spark.conf.set(limit, before)
    assert found[0] == found[1] - 2


def test_scd1_upsert_keeps_unchanged_time(spark):
    old = spark.createDataFrame([("P1", "One", "AA", _dt.datetime(2026, 1, 1)), ("P2", "Two", "BB", _dt.datetime(2026, 1, 1))],
                                "port_code string, port_name string, country string, updated_at timestamp")
    new = spark.createDataFrame([("P1", "One", "AA"), ("P2", "Deux", "BB"), ("P3", "Three", "CC")],
                                "port_code string, port_name string, country string")
    now = _dt.datetime(2026, 6, 1)
    got = {r["port_code"]: (r["port_name"], r["updated_at"]) for r in dims.scd1_upsert(old, new, ["port_code"], ["port_name", "country"], now).collect()}
    assert got == {"P1": ("One", _dt.datetime(2026, 1, 1)), "P2": ("Deux", now), "P3": ("Three", now)}
    kept = dims.scd1_upsert(old, new.filter("port_code = 'P3'"), ["port_code"], ["port_name", "country"], now)
    assert kept.count() == 3


def test_calendar_widens_to_events(spark):
    ev = spark.createDataFrame([(_dt.datetime(2016, 5, 2, 1, 0),)], "event_ts timestamp_ntz")
    cal = dims.build_calendar(spark, ev)
    row = cal.filter("date_key = 20160502").first()
    assert (row["day_name"], row["month_name"], row["is_weekend"], row["year_month"]) == ("Monday", "May", False, "2016-05")
    assert cal.filter("date_key = 20271231").count() == 1
    assert cal.filter("date_key = -1").first()["day_name"] == "Unknown"
    assert cal.filter("date_key = 20270101").first()["week_of_year"] == 53


def test_cycle_attributes_from_earliest_disc(spark):
    dim = _dim(spark, [("BRTU6300296", "40DC", "OWN", "2025-03-09")], [("BRTU6300296", "45HC", "OWN", "2026-04-02")])
    rows = [
        ("E1", "BRTU6300296", D(2025, 3, 9), "P1", "C1", "DISC", _dt.datetime(2026, 3, 31, 8, 0), "B1"),
        ("E2", "BRTU6300296", D(2026, 4, 2), "P2", "C2", "DISC", _dt.datetime(2026, 4, 4, 8, 0), "B1"),
        ("E3", "BRTU6300296", D(2026, 4, 2), "P2", "C2", "GTOT", _dt.datetime(2026, 4, 6, 8, 0), "B1"),
        ("E4", "BRTU6300296", D(2026, 4, 2), "P2", "C2", "GTIN", _dt.datetime(2026, 4, 9, 8, 0), None),
        ("E5", "UNKNOWN", None, "P2", "C2", "DISC", _dt.datetime(2026, 4, 9, 8, 0), "B9"),
    ]
    fact = spark.createDataFrame(rows, "event_id string, container_no string, version_from date, port_code string, "
                                       "customer_id string, event_type string, event_ts timestamp_ntz, booking_ref string")
    got = {r["booking_ref"]: r for r in cyc.event_cycles(fact, dim).collect()}
    assert set(got) == {"B1", None}
    b1 = got["B1"]
    assert (b1["container_type"], b1["customer_id"], b1["port_code"], b1["cycle_no"]) == ("40DC", "C1", "P1", 1)
    assert got[None]["exclude_reason"] == "no DISC event" and got[None]["cycle_no"] is None
