"""Analyses without an exact SQL answer: quantile rank error, spot checks and recall."""

import bisect
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from berth.plans import audit, jobs
from berth.plans.reference_sql import with_layers
from tests.compare import data_dir, duck

DWELL_SQL = with_layers(
    "SELECT port_code, epoch(gtot_ts - disc_ts) / 3600.0 AS h FROM cycles "
    "WHERE exclude_reason IS NULL AND disc_ts IS NOT NULL AND gtot_ts IS NOT NULL"
)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_dwell_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    hours = defaultdict(list)
    for port, h in duck(folder).execute(DWELL_SQL).fetchall():
        hours[port].append(h)
    for v in hours.values():
        v.sort()
    got = {r["port_code"]: r for r in jobs.dwell_quantiles_by_port(spark, folder).collect()}
    assert set(got) == set(hours)
    for port, values in hours.items():
        n = len(values)
        assert got[port]["cycles"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[port][col]
            # ranks (1-based) held by this value among the port's dwell hours
            lo = bisect.bisect_left(values, v - 1e-9) + 1
            hi = bisect.bisect_right(values, v + 1e-9)
            assert lo <= hi, f"{port} {col}={v} is not a dwell value"
            exact = max(1, math.ceil(q * n))
            assert lo - slack <= exact <= hi + slack, f"{port} {col} ranks {lo}-{hi}, exact {exact}"


def test_spot_check_matches_one_charge_per_case(spark):
    # Made-up charges: two candidates for the first case, none for the third.
    charges = spark.createDataFrame(
        [("C2", 1, "DEMURRAGE", "20DC", 8, Decimal("120.00")), ("C1", 3, "DEMURRAGE", "20DC", 8, Decimal("120.00")),
         ("C3", 1, "DETENTION", "40HC", 9, Decimal("99.00"))],
        "container_no string, cycle_no int, charge_type string, container_type string, charge_days int, "
        "charge_usd decimal(12,2)")
    cases = spark.createDataFrame(
        [(1, "DEMURRAGE", "20DC", 8, Decimal("120.00")), (2, "DETENTION", "40HC", 9, Decimal("100.00")),
         (3, "DETENTION", "20DC", 30, Decimal("1.00"))],
        "case_id int, charge_type string, container_type string, charge_days int, expected_usd decimal(12,2)")
    rows = {r["case_id"]: r for r in audit.spot_check_charges(cases, charges).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["container_no"], rows[1]["cycle_no"], rows[1]["result"]) == ("C1", 3, "PASS")
    assert rows[2]["result"] == "FAIL" and rows[2]["charge_usd"] == Decimal("99.00")


def test_recall_counts_distinct_ids(spark):
    injected = spark.createDataFrame(
        [("missing_key", "A"), ("missing_key", "B"), ("missing_key", "B"), ("bad_ts", "C")], "error_type string, id string")
    detected = spark.createDataFrame(
        [("missing_key", "B"), ("missing_key", "B"), ("missing_key", "Z"), ("bad_ts", "A")], "error_type string, id string")
    rows = {r["error_type"]: tuple(r)[1:] for r in audit.recall(injected, detected).collect()}
    assert rows == {"missing_key": (2, 1, Decimal("50.0")), "bad_ts": (1, 0, Decimal("0.0"))}
