"""The table store: committed segments, and fact upserts that rewrite only the segments they touch."""

import datetime as _dt

from pyspark.sql import functions as F

from berth.operators import facts
from berth.schemas import FACT_STORE_COLUMNS
from berth.sources.store import TableStore, shared_folder

SCHEMA = ("event_id string, container_no string, version_from date, port_code string, customer_id string, "
          "vessel_id string, date_key int, event_type string, event_ts timestamp, booking_ref string, "
          "voyage_no string, container_type string")


def _rows(spark, items):
    # Made-up fact rows: (event_id, port_code, day of March 2026).
    return spark.createDataFrame(
        [(e, "QNTU5310041", _dt.date(2026, 1, 1), p, "C1", "UNKNOWN", 20260300 + d, "DISC",
          _dt.datetime(2026, 3, d, 10), "BK1", None, "20DC") for e, p, d in items], SCHEMA)


def test_upsert_rewrites_only_touched_segments(spark):
    store = TableStore(spark, shared_folder(spark, "store"))
    batches = [[("E1", "P1", 1), ("E2", "P1", 1)], [("E3", "P1", 2), ("E4", "P1", 2)], [("E5", "P1", 3)]]
    for i, items in enumerate(batches, start=1):
        store.append("event_fact", _rows(spark, items).withColumn("batch_id", F.lit(i).cast("long")), i)
    before = store.segments("event_fact")
    whole = store.read("event_fact").select(*FACT_STORE_COLUMNS)
    # E3 moves port, E4 is unchanged, E6 is new.
    source = _rows(spark, [("E3", "P2", 2), ("E4", "P1", 2), ("E6", "P1", 4)])
    change, rewritten = facts.upsert_fact_segments(store, source, 4)
    assert rewritten == 1 and change["mode"] == "replace"
    kept_paths = [s["path"] for s in change["segments"][:-1]]
    assert kept_paths == [before[0]["path"], before[2]["path"]]
    store.commit({"event_fact": change})
    got = store.read("event_fact")
    expected = facts.upsert_facts(whole, source)
    assert sorted(tuple(r) for r in got.select(*FACT_STORE_COLUMNS).collect()) == \
        sorted(tuple(r) for r in expected.collect())
    ids = {r["event_id"]: (r["port_code"], r["batch_id"]) for r in got.collect()}
    assert ids["E3"] == ("P2", 4) and ids["E4"] == ("P1", 2) and ids["E6"] == ("P1", 4) and ids["E1"] == ("P1", 1)


def test_upsert_looks_up_matches_without_resolving(spark):
    # Made-up rows. Any use of the resolved rows' ids to find stored matches would fail here, as only the staged ids match.
    store = TableStore(spark, shared_folder(spark, "store"))
    store.append("event_fact", _rows(spark, [("E1", "P1", 1)]).withColumn("batch_id", F.lit(1).cast("long")), 1)
    staged = spark.createDataFrame([("E1",)], "event_id string")
    assert facts.upsert_fact_segments(store, _rows(spark, [("E9", "P1", 5)]), 2, staged=staged)[1] == 1
    staged = spark.createDataFrame([("E9",)], "event_id string")
    assert facts.upsert_fact_segments(store, _rows(spark, [("E9", "P1", 5)]), 2, staged=staged)[1] == 0


def test_upsert_without_match_appends(spark):
    store = TableStore(spark, shared_folder(spark, "store"))
    store.append("event_fact", _rows(spark, [("E1", "P1", 1)]).withColumn("batch_id", F.lit(1).cast("long")), 1)
    change, rewritten = facts.upsert_fact_segments(store, _rows(spark, [("E9", "P1", 5)]), 2)
    assert rewritten == 0 and change["mode"] == "append" and len(change["segments"]) == 1


def test_lookup_without_key_never_matches(spark):
    # Made-up events: one without a booking whose id happens to equal a booking number.
    ev = spark.createDataFrame([("BK1", None), ("E2", "BK1"), ("E3", "BK9")], "event_id string, booking_ref string")
    table = spark.createDataFrame([("BK1", "C1")], "booking_ref string, _cid string")
    got = {r["event_id"]: r["_cid"] for r in facts._lookup(ev, "booking_ref", table, "booking_ref", "_cid").collect()}
    assert got == {"BK1": None, "E2": "C1", "E3": None}
