"""Invoices, missing reports, shared keys and build differences on a few invented rows worked out by hand."""

import datetime as _dt
from decimal import Decimal

from berth.operators import dimensions as dims
from berth.operators.cleanse import type_snapshot
from berth.plans import audit
from tests.feed import snapshot

D = _dt.date
CHARGES = ("customer_id string, container_no string, booking_ref string, charge_type string, container_type string, start_date date, "
           "charge_days int, is_open boolean, charge_usd decimal(12,2)")


def test_missing_event_reports(spark):
    fact = spark.createDataFrame([("B1", "GTOT"), ("B1", "LOAD"), ("B2", "GTIN"), ("B2", "GTIN"), (None, "GTIN")], "booking_ref string, event_type string")
    shipments = type_snapshot(snapshot(spark, "shipments", [
        ("B1", "C1", "BOX1", "V1", "FROM", "TO"), ("B2", "C1", "BOX2", "NONE", "FROM", "TO"), ("B3", "C1", "BOX3", "V1", "FROM", "TO"), ("B4", "C1", "BOX4", "NONE", "FROM", "TO"),
    ]), "shipments")
    voyages = type_snapshot(snapshot(spark, "voyages", [("V1", "S1", "FROM", "TO", "2026-03-07 23:00:00", "2026-03-08 00:00:00")]), "voyages")
    got = audit.missing_event_reports(fact, shipments, voyages, D(2026, 3, 10)).collect()
    assert sorted((r.booking_ref, r.event_type, r.reason, r.port_code) for r in got) == [
        ("B1", "DISC", "later event", "TO"), ("B2", "DISC", "later event", "TO"), ("B2", "GTOT", "later event", "TO"), ("B2", "LOAD", "later event", "FROM"),
        ("B3", "LOAD", "voyage date", "FROM"),
    ]


def test_shared_surrogate_keys(spark):
    def members(key, member, rows):
        return spark.createDataFrame(rows, f"{key} long, {member} string")

    versions = "container_sk long, container_no string, valid_from date"
    dimensions = {
        "container": spark.createDataFrame([(1, "BOX1", D(2025, 1, 1)), (1, "BOX1", D(2026, 1, 1)), (2, "BOX2", D(2025, 1, 1))], versions),
        "port": members("port_sk", "port_code", [(1, "P1"), (2, "P2"), (2, "P2")]),
        "customer": members("customer_sk", "customer_id", [(7, "C1"), (7, "C2")]),
        "vessel": members("vessel_sk", "vessel_id", []),
    }
    fact = spark.createDataFrame([("BOX1", D(2026, 1, 1), "P1", "C2", "S1"), ("BOX1", D(2026, 1, 1), "P1", "C2", "S1"), ("UNKNOWN", None, "P1", "C3", "S1")],
                                 "container_no string, version_from date, port_code string, customer_id string, vessel_id string")
    got = audit.mixed_up_members(dims.shared_surrogate_keys(dimensions), fact).collect()
    assert {(r.dimension, r.member, r.valid_from): r.events for r in got} == {
        ("container", "BOX1", D(2025, 1, 1)): 0, ("container", "BOX1", D(2026, 1, 1)): 2, ("customer", "C1", None): 0, ("customer", "C2", None): 2,
    }


def test_row_differences_count_copies(spark):
    schema = "a string, b int"
    left = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("y", None)], schema)
    right = spark.createDataFrame([("x", 1), (None, 2), ("y", 3)], schema)
    got = audit.row_differences(left, right, ["a", "b"]).collect()
    assert sorted((r.only_in, r.a, r.b or 0) for r in got) == [("left", "x", 1), ("left", "y", 0), ("right", "y", 3)]


def test_late_returner_recall_and_watch_list(spark):
    def month(customer, m, n, days):
        return [(customer, f"{customer}-{m}-{i}", None, "DETENTION", "20DC", D(2026, m, 1), days, False, Decimal(1)) for i in range(n)]

    rows = [r for m in (1, 2, 3) for r in month("C1", m, 10, 9)] + month("C2", 1, 1, 9) + month("C3", 1, 2, 4) + month("C3", 2, 2, 5) + month("UNKNOWN", 1, 1, 99)
    charges = spark.createDataFrame(rows, CHARGES)
    shippers = type_snapshot(snapshot(spark, "shippers", [("C1", "One", "Retail"), ("C2", "Same", "Retail"), ("C3", "Same", "Retail")]), "shippers")
    planted = spark.createDataFrame([("C1",), ("C3",)], "customer_id string")
    got = {r.customer_id: tuple(r)[1:] for r in audit.late_returner_recall(charges, shippers, planted).collect()}
    assert got == {"C1": (True, 30, Decimal("9.0"), 1, 1), "C2": (False, 1, Decimal("9.0"), 1, 0), "C3": (True, 4, Decimal("4.5"), 3, 0)}
    top = audit.slowest_returners(charges, shippers, 2, spark.createDataFrame([("C3",)], "customer_id string"))
    assert {r.customer_name: r.on_watch_list for r in top.collect()} == {"Unknown": False, "One": False}


def test_error_detections(spark):
    rejected = spark.createDataFrame([(" ev1 ", "duplicate in batch"), ("EV2", "missing key"), (None, "missing key")], "event_id string, reject_reason string")
    staged = spark.createDataFrame([("EV3", "VDMU4812077"), ("EV4", "VDMU4812078")], "event_id string, container_no string")
    fact = spark.createDataFrame([("EV3", "UNKNOWN"), ("EV4", "P1")], "event_id string, port_code string")
    day = [_dt.datetime(2026, 1, d, 12) for d in range(1, 8)]
    cycles = spark.createDataFrame([
        ("BOX1", "B1", day[2], day[1], None, "sequence error"), ("BOX2", "B2", day[1], day[2], None, None),
        ("BOX3", "B3", day[1], day[3], None, None), ("BOX4", "B4", day[1], day[2], day[3], None),
    ], "container_no string, booking_ref string, disc_ts timestamp_ntz, gtot_ts timestamp_ntz, gtin_ts timestamp_ntz, exclude_reason string")
    got = audit.error_detections(rejected, staged, fact, cycles, D(2026, 3, 4)).collect()
    assert {(r.error_type, r.id) for r in got} == {
        ("duplicate_event", "EV1"), ("missing_key", "EV2"), ("missing_key", None), ("bad_check_digit", "EV4"), ("unknown_port", "EV3"),
        ("out_of_order", "BOX1:B1"), ("missing_gtin", "BOX2:B2"),
    }
