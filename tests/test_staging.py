"""Staging rules: normalising, the ordered reject reasons, first arrival wins, and batches."""

import datetime as _dt
import re
import string

from pyspark.sql import functions as F

from berth.functions.iso6346 import expected_check_digit, is_valid_container_no
from berth.operators import cleanse
from berth.schemas import LANDED_SCHEMA
from berth.sources.events import eligible_lines, lines_to_load, manifest_rows, read_event_csv
from tests.feed import landed

GOOD = "2026-03-04 10:15:00"


def _classify(spark, files, loaded=None, per_file=False):
    raw = eligible_lines(landed(spark, files))
    loaded_df = spark.createDataFrame([(x,) for x in loaded], "event_id string") if loaded is not None else None
    out = cleanse.classify_events(raw, loaded_df, per_file)
    return {(r["source_file"], r["line_no"]): r["reject_reason"] for r in out.collect()}


def test_reject_reasons_in_order(spark):
    # Made-up lines, each breaking one rule (or two, where the first must win).
    lines = [
        (" ev1 ", "qntu5310041", "disc", GOOD, " p1 ", "b", None),
        ("EV1", "QNTU5310041", "DISC", GOOD, "P1", "B", None),
        ("EV2", "   ", "DISC", "bad", "P1", "B", None),
        ("EV3", "QNTU5310041", "DISC", "2026-02-30 10:00:00", "P1", "B", None),
        ("EV4", "QNTU5310041", None, GOOD, "P1", "B", None),
        ("EV5", "QNTU5310041", "XRAY", GOOD, "P1", "B", None),
        (None, "QNTU5310041", "DISC", GOOD, "P1", "B", None),
        ("EV6", "QNTU5310041", "GTOT", "2026-03-04T10:15:00", "P1", "B", None),
        ("EV6", "QNTU5310041", "GTOT", GOOD, "P1", "B", None),
        ("EV7", "QNTU5310041", "LOAD", GOOD, "P1", "B", None),
    ]
    got = _classify(spark, {"in/events_2026-03-04.csv": lines}, loaded=["EV7"])
    f = "in/events_2026-03-04.csv"
    assert got[(f, 1)] is None
    assert got[(f, 2)] == "duplicate in batch"
    assert got[(f, 3)] == "missing key"
    assert got[(f, 4)] == "invalid timestamp"
    assert got[(f, 5)] == "invalid event type"
    assert got[(f, 6)] == "invalid event type"
    assert got[(f, 7)] == "missing key"
    assert got[(f, 8)] == "invalid timestamp"
    assert got[(f, 9)] == "duplicate in batch"
    assert got[(f, 10)] == "duplicate of loaded event"


def test_arrival_order_is_file_date_then_path(spark):
    a = ("EV1", "QNTU5310041", "DISC", GOOD, "P1", "B", None)
    got = _classify(spark, {"z/events_2026-03-05.csv": [a], "y/events_2026-03-04.csv": [a], "x/events_2026-03-05.csv": [a]})
    assert got[("y/events_2026-03-04.csv", 1)] is None
    assert got[("x/events_2026-03-05.csv", 1)] == "duplicate in batch"
    assert got[("z/events_2026-03-05.csv", 1)] == "duplicate in batch"


def test_file_batches_equal_sequential_loads(spark):
    bad = ("EV1", "QNTU5310041", "DISC", "nope", "P1", "B", None)
    good = ("EV1", "QNTU5310041", "DISC", GOOD, "P1", "B", None)
    files = {"in/events_2026-03-04.csv": [bad, good], "in/events_2026-03-05.csv": [good, good],
             "in/events_2026-03-06.csv": [good]}
    got = _classify(spark, files, per_file=True)
    assert got[("in/events_2026-03-04.csv", 1)] == "invalid timestamp"
    assert got[("in/events_2026-03-04.csv", 2)] == "duplicate in batch"
    assert got[("in/events_2026-03-05.csv", 1)] is None
    assert got[("in/events_2026-03-05.csv", 2)] == "duplicate in batch"
    assert got[("in/events_2026-03-06.csv", 1)] == "duplicate of loaded event"


def test_file_rules(spark):
    line = ("EV1", "QNTU5310041", "DISC", GOOD, "P1", "B", None)
    df = landed(spark, {
        "in/events_2026-03-04.csv": [line], "in/events_2026-03-04.csv.tmp": [line], "in/events_20260304.csv": [line],
        "in/Events_2026-03-04 (1).csv": [line], "in/events_2026-02-30.csv": [line],
    })
    assert [r["source_file"] for r in eligible_lines(df).collect()] == ["in/events_2026-03-04.csv"]
    assert eligible_lines(df, until="2026-03-03").count() == 0


def test_only_earliest_delivery_counts(spark):
    first = landed(spark, {"in/events_2026-03-04.csv": [("EV1", "C", "DISC", GOOD, "P", "B", None)]})
    again = landed(spark, {"in/events_2026-03-04.csv": [("EV9", "C", "DISC", GOOD, "P", "B", None)] * 2},
                   received=_dt.datetime(2026, 7, 5))
    out = eligible_lines(first.unionByName(again).unionByName(first)).collect()
    assert [r["event_id"] for r in out] == ["EV1"]


def test_accepted_values_are_normalised(spark):
    raw = eligible_lines(landed(spark, {"in/events_2026-03-04.csv": [
        (" ev1 ", " qntu5310041 ", " gtot ", f" {GOOD} ", "", " bk1 ", "  ")]}))
    row = cleanse.stage_events(raw).first()
    assert row["event_id"] == "EV1" and row["event_type"] == "GTOT"
    assert row["container_no"] == "QNTU5310041 "
    assert row["port_code"] is None and row["voyage_no"] is None and row["booking_ref"] == "BK1"
    assert str(row["event_ts"]) == "2026-03-04 10:15:00"


def test_check_digit(spark):
    df = spark.createDataFrame([("BRTU1048728",), ("BRTU1048729",), ("BRTU104872",), ("BRTU1048728\n",), (None,)], "c string")
    got = [(r[0], r[1]) for r in df.select(expected_check_digit("c"), is_valid_container_no("c")).collect()]
    assert got == [(8, True), (8, False), (None, False), (None, False), (None, False)]


def test_check_digit_of_every_letter_in_code_that_the_jvm_compiles(spark, capsys):
    numbers = [f"{letter}{other}{letter}{'UJZ'[i % 3]}{i * 38417 % 1_000_000:06d}0" for i, (letter, other) in enumerate(zip(string.ascii_uppercase, reversed(string.ascii_uppercase)))]
    # Letters are worth 10 upward without the multiples of 11.
    worth = {str(d): d for d in range(10)} | dict(zip(string.ascii_uppercase, (v for v in range(10, 39) if v % 11)))
    expected = [sum(worth[c] << i for i, c in enumerate(n[:10])) % 11 % 10 for n in numbers]
    checked = spark.createDataFrame([(n,) for n in numbers], "c string").select("c", expected_check_digit("c"), is_valid_container_no("c"))
    assert [tuple(r) for r in checked.collect()] == [(n, d, d == 0) for n, d in zip(numbers, expected)]
    checked.explain("codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))) < 8000  # longer methods are interpreted


def test_snapshot_failure_writes_nothing(spark, tmp_path):
    from tests.feed import snapshot
    bad = snapshot(spark, "containers", [("ABCU1234567", "20DC", "OWN", "2025-13-01")])
    typed = cleanse.type_snapshot(bad, "containers")
    target = str(tmp_path / "out")
    try:
        typed.write.parquet(target)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_tariff_to_day_lenient(spark):
    from tests.feed import snapshot
    rows = [("demurrage ", " 20dc", " 11 ", v, "80.00") for v in (None, "", " ", "abc", "5.5", " 14 ")]
    got = [r["to_day"] for r in cleanse.type_tariff(snapshot(spark, "tariff_tiers", rows)).collect()]
    assert got == [None, None, None, None, None, 14]
    assert cleanse.type_tariff(snapshot(spark, "tariff_tiers", rows)).select(F.first("charge_type")).first()[0] == "DEMURRAGE"


def test_csv_line_numbers_across_splits(spark, tmp_path):
    # Made-up event files, read in many small splits so that a file spans several tasks.
    folder = tmp_path / "landing"
    folder.mkdir()
    for day, n in (("2026-03-01", 1500), ("2026-03-02", 7)):
        lines = ["event_id,container_no,event_type,event_ts,port_code,booking_ref,voyage_no"]
        lines += [f"E{day}-{i},QNTU5310041,DISC,{day} 10:00:00,P1,BK{i},V1" for i in range(1, n + 1)]
        (folder / f"events_{day}.csv").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_event_csv(spark, str(folder))
        assert df.select("source_file").distinct().count() == 2
        got = df.select("event_id", "line_no").collect()
        splits = spark.read.option("header", True).csv(str(folder / "events_2026-03-01.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 1507
    assert all(r["event_id"].rsplit("-", 1)[1] == str(r["line_no"]) for r in got)
    assert df.columns == [f.name for f in LANDED_SCHEMA.fields]
    assert splits > 3


def shuffles_of(df, column: str) -> int:
    """How many exchanges of the plan, broadcasts aside, carry a column."""
    steps = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    return sum(") Exchange" in s and f"{column}#" in s for s in steps)


def test_lines_are_shuffled_once_at_most(spark, tmp_path):
    # Made-up lines, stored first, as a plan over rows in memory looks different.
    files = {f"in/events_2026-03-0{d}.csv": [(f"EV{d}", "BRTU1000101", "DISC", f"2026-03-0{d} 10:00:00", "P1", "B", None)] for d in (4, 5)}
    landed(spark, files).write.parquet(str(tmp_path / "landed"))
    lines = eligible_lines(spark.read.parquet(str(tmp_path / "landed")))
    assert shuffles_of(lines, "booking_ref") == 0
    loaded = spark.createDataFrame([("EV4",)], "event_id string")
    for per_file in (False, True):
        classified = cleanse.classify_events(lines, loaded, per_file)
        assert shuffles_of(classified, "booking_ref") <= 1
        assert {r.event_id: r.reject_reason for r in classified.collect()} == {"EV4": "duplicate of loaded event", "EV5": None}


def test_lines_are_shuffled_only_when_many_ids_repeat(spark, tmp_path, monkeypatch):
    # Made-up lines, stored first, as a plan over rows in memory looks different.
    def line(event_id, ts=GOOD):
        return (event_id, "BRTU1000101", "DISC", ts, "P1", "B", None)

    files = {"in/events_2026-03-04.csv": [line("EV1", "nope"), line("EV2"), line(None), line("EV4"), line("EV4 ")],
             "in/events_2026-03-05.csv": [line("ev1"), line("EV2"), line("EV3"), line("  ")]}
    landed(spark, files).write.parquet(str(tmp_path / "landed"))
    lines = eligible_lines(spark.read.parquet(str(tmp_path / "landed")))
    loaded = spark.createDataFrame([("EV3",)], "event_id string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for per_file, last in ((False, ["duplicate in batch"] * 2), (True, [None, "duplicate of loaded event"])):
            expected = ["invalid timestamp", None, "missing key", None, "duplicate in batch", *last, "duplicate of loaded event", "missing key"]
            for most, shuffles in ((cleanse.MOST_BROADCAST_IDS, 0), (0, 1)):
                monkeypatch.setattr(cleanse, "MOST_BROADCAST_IDS", most)
                classified = cleanse.classify_events(lines, loaded, per_file)
                assert shuffles_of(classified, "booking_ref") == shuffles
                assert [r.reject_reason for r in classified.orderBy("source_file", "line_no").collect()] == expected
                monkeypatch.undo()
    finally:
        spark.conf.set(limit, before)


def test_copied_lines_collapse_and_numbers_may_have_gaps(spark):
    # Made-up lines: numbers 1 and 40000 of one delivery, the second landed twice.
    one = landed(spark, {"in/events_2026-03-04.csv": [("EV1", "BRTU1000101", "DISC", "2026-03-04 10:00:00", "P1", "B", None)]})
    far = one.withColumn("line_no", one.line_no + 39_999)
    assert sorted(r.line_no for r in eligible_lines(one.unionByName(far).unionByName(far)).collect()) == [1, 40_000]


def test_lines_of_loaded_files_are_not_read_again(spark, tmp_path):
    # Made-up lines of two days, stored first, as only a plan over files shows what is read.
    files = {f"in/events_2026-03-0{d}.csv": [(f"EV{d}", "BRTU1000101", "DISC", f"2026-03-0{d} 10:00:00", "P1", "B", None)] for d in (4, 5)}
    landed(spark, files).write.parquet(str(tmp_path / "landed"))
    feed = spark.read.parquet(str(tmp_path / "landed"))
    raw = eligible_lines(feed)
    rest, continued = lines_to_load(feed, manifest_rows(raw.filter("event_id = 'EV4'")), raw)
    assert [r.event_id for r in rest.collect()] == ["EV5"] and not continued
    nothing, continued = lines_to_load(feed, manifest_rows(raw), raw)
    assert "FileScan" not in nothing._jdf.queryExecution().executedPlan().toString()
    assert nothing.count() == 0 and not continued
