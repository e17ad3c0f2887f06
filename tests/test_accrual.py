"""Accrual, adjustments and slicer settings on a few invented charges whose answers are worked out by hand."""

import datetime as _dt
from decimal import Decimal

from berth.operators.cleanse import type_snapshot
from berth.plans import accrual, marts
from tests.feed import TARIFF, snapshot

START = _dt.date(2026, 3, 1)


def test_daily_accrual(spark):
    schema = "port_code string, charge_type string, container_type string, start_date date, charge_days int, charge_usd decimal(12,2)"
    rows = [
        ("P1", "DEMURRAGE", "20DC", START, 6, Decimal(70)),
        ("P1", "DEMURRAGE", "20DC", START, 6, Decimal(70)),
        ("P1", "DEMURRAGE", "40HC", START + _dt.timedelta(4), 1, Decimal(0)),
        ("P2", "DETENTION", "20DC", START, -2, Decimal(0)),
        ("P2", "DETENTION", "9XXX", START, 1, Decimal(0)),
    ]
    tariff = type_snapshot(snapshot(spark, "tariff_tiers", TARIFF), "tariff_tiers")
    got = {(r.accrual_date.day, r.port_code): (r.clocks, r.billable_clocks, r.accrued_usd) for r in accrual.daily_accrual(spark.createDataFrame(rows, schema), tariff).collect()}
    free = {(day, "P1"): (2, 0, Decimal(0)) for day in range(1, 5)}
    assert got == free | {(5, "P1"): (3, 2, Decimal(70)), (6, "P1"): (2, 2, Decimal(70)), (1, "P2"): (1, 0, Decimal(0))}


def test_charge_adjustments(spark):
    schema = "container_no string, booking_ref string, charge_type string, charge_usd decimal(12,2), is_open boolean"

    def charges(*rows):
        return spark.createDataFrame([(c, b, "DEMURRAGE", Decimal(usd), is_open) for c, b, usd, is_open in rows], schema)

    before = charges(("A", None, 10, True), ("B", "K", 5, True), ("C", "K", 7, False), ("D", "K", 0, False))
    after = charges(("A", None, 10, False), ("B", "K", 9, True), ("C", "K", 7, False), ("E", None, 0, True))
    got = {r.container_no: (r.booking_ref, r.change, r.usd_before, r.usd_after, r.adjustment_usd) for r in accrual.charge_adjustments(before, after).collect()}
    assert got == {
        "A": (None, "closed", 10, 10, 0), "B": ("K", "repriced", 5, 9, 4), "D": ("K", "withdrawn", 0, 0, 0), "E": (None, "added", 0, 0, 0),
    }


def test_slicer_selections(spark):
    schema = "charge_type string, container_type string, segment string, charge_usd decimal(12,2), charge_days int, is_open int, over_free_time int"
    mart = spark.createDataFrame([
        ("DEMURRAGE", "20DC", "Retail", Decimal(30), 6, 1, 1),
        ("DETENTION", "20DC", "Retail", Decimal(0), 4, 0, 0),
        ("DETENTION", "40HC", None, Decimal(8), 9, 0, 1),
    ], schema)
    rows = {(r.charge_type, r.container_type, r.segment): r for r in marts.slicer_selections(mart).collect()}
    assert len(rows) == 14
    everything = rows[None, None, None]
    assert (everything.total_usd, everything.open_exposure_usd, everything.charge_cycles, everything.avg_closed_detention_days) == (38, 30, 3, 6.5)
    # Demurrage keeps its own charge type where the slicer names the other one.
    other = rows["DETENTION", None, None]
    assert (other.total_usd, other.demurrage_usd, other.detention_usd, other.charge_cycles, other.share_over_free_time) == (8, 30, 8, 2, 0.5)
    one = rows["DEMURRAGE", "20DC", "Retail"]
    assert (one.total_usd, one.detention_usd, one.closed_detention_cycles, one.avg_closed_detention_days) == (30, 0, 1, 4)
    assert marts.slicer_selections(mart.limit(0)).count() == 0
