"""Reconciliation and audit reports: layer counts, rejects, history checks, lookups that missed, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.iso6346 import is_valid_container_no
from ..functions.text import code, last_path_segment
from ..operators.dimensions import UNKNOWN_CONTAINER
from ..operators.quality import STALE_DAYS, quarantine_cycles
from ..schemas import (
    CHARGE_COLUMNS, DETENTION, DUPLICATE_IN_BATCH, DUPLICATE_OF_LOADED, EVENT_TYPES, FACT_COLUMNS, INVALID_EVENT_TYPE, INVALID_TIMESTAMP,
    MISSING_KEY, QUARANTINE_COLUMNS, UNKNOWN,
)
from .analytics import late_return_streaks, with_customer_name


def _count(df: DataFrame, label: str, name: str = "layer") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(label).alias(name), "row_count")


def layer_census(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named layer, one row each, so losses between layers show."""
    parts = [_count(df, name) for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).cast("long").alias("rejected_rows"))


def scd2_audit(dim: DataFrame) -> DataFrame:
    """Keys with history, keys with several current rows, empty intervals, and gaps or overlaps between versions."""
    v = dim.filter(F.col("container_sk") != -1)
    w = Window.partitionBy("container_no").orderBy("valid_from")
    per_version = v.withColumn("_next", F.lead("valid_from").over(w))
    keys = v.groupBy("container_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_current")).alias("cur")
    )
    k = keys.agg(F.struct(F.count_if(F.col("n") > 1).alias("h"), F.count_if(F.col("cur") > 1).alias("c"))).scalar()
    return per_version.agg(
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).cast("long").alias("nonpositive_intervals"),
        F.count_if(F.col("_next").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next"))).cast("long").alias("gaps_or_overlaps"),
    ).select(
        k["h"].cast("long").alias("keys_with_history"), k["c"].cast("long").alias("keys_with_several_current"),
        "nonpositive_intervals", "gaps_or_overlaps",
    )


def default_container(dim: DataFrame):
    """Smallest container number with more than one version (a scalar subquery)."""
    multi = dim.filter(F.col("container_sk") != -1).groupBy("container_no").agg(F.count(F.lit(1)).alias("n"))
    return multi.filter(F.col("n") > 1).agg(F.min("container_no")).scalar()


def version_history(dim: DataFrame, container_no: str | None = None) -> DataFrame:
    key = F.upper(F.trim(F.lit(container_no))) if container_no is not None else default_container(dim)
    return dim.filter((F.col("container_sk") != -1) & (F.col("container_no") == key)).select(
        "container_no", "container_type", "owner_type", "valid_from", "valid_to", "is_current"
    )


def container_timeline(fact: DataFrame, dim: DataFrame, container_no: str | None = None) -> DataFrame:
    """One container's events with the owner and version validity in force at each."""
    key = F.upper(F.trim(F.lit(container_no))) if container_no is not None else default_container(dim)
    ev = fact.filter(F.col("container_no") == key)
    v = dim.filter((F.col("container_sk") != -1) & (F.col("container_no") == key)).select(
        F.col("container_no").alias("_c"), "owner_type", "valid_from", "valid_to"
    )
    return ev.join(v, (F.col("container_no") == F.col("_c")) & (F.col("version_from") == F.col("valid_from")), "inner").select(
        "event_id", "event_type", "event_ts", "port_code", "booking_ref", "owner_type", "valid_from", "valid_to"
    )


def unknown_member_counts(fact: DataFrame) -> DataFrame:
    return fact.agg(*[
        F.count_if(F.col(c) == UNKNOWN).cast("long").alias(f"unknown_{n}")
        for c, n in [("container_no", "container"), ("port_code", "port"), ("customer_id", "customer"), ("vessel_id", "vessel")]
    ])


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Staged events dated before the date in their file name; a same-day delay is not late."""
    name_date = F.regexp_extract(last_path_segment("source_file"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    return staged.agg(
        F.count_if(F.to_date("event_ts") < name_date).cast("long").alias("late_events"),
        F.count(F.lit(1)).cast("long").alias("total_events"),
    )


def event_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("long").alias("events"), F.count_distinct(F.to_date("event_ts")).cast("long").alias("event_days")
    )


def charge_summary(charges: DataFrame) -> DataFrame:
    return charges.groupBy("charge_type").agg(
        F.count(F.lit(1)).cast("long").alias("charge_rows"),
        F.count_if(F.col("is_open")).cast("long").alias("open_rows"),
        F.count_if(F.col("charge_usd") > 0).cast("long").alias("over_free_rows"),
        F.sum("charge_usd").cast("decimal(18,2)").alias("total_usd"),
        F.avg("charge_days").cast("double").alias("avg_days"),
        F.min("charge_days").cast("int").alias("min_days"),
        F.max("charge_days").cast("int").alias("max_days"),
        F.max("as_of_date").alias("as_of_date"),
    )


def slowest_returners(charges: DataFrame, shippers: DataFrame, n: int = 10, watch_list: DataFrame | None = None) -> DataFrame:
    """The ``n`` customer names with the longest mean closed detention (ties by name), with its cost.

    With a ``watch_list`` of ``customer_id``, a column ``on_watch_list`` tells which names belong to a listed customer.
    """
    closed = charges.filter((F.col("charge_type") == DETENTION) & ~F.col("is_open"))
    per_id = closed.groupBy("customer_id").agg(
        F.sum("charge_days").alias("_days"), F.sum("charge_usd").alias("_usd"), F.count(F.lit(1)).alias("_n"))
    per = with_customer_name(per_id, shippers).groupBy("customer_name").agg(
        F.sum("_usd").cast("decimal(18,2)").alias("detention_usd"), F.sum("_n").cast("long").alias("closed_cycles"),
        (F.sum("_days").cast("decimal(38,18)") / F.sum("_n")).alias("_exact"),
    )
    top = per.orderBy(F.col("_exact").desc(), F.col("customer_name").asc()).limit(n).select(
        "customer_name", F.round(F.col("_exact"), 1).cast("decimal(6,1)").alias("avg_detention_days"),
        "detention_usd", "closed_cycles",
    )
    if watch_list is None:
        return top
    watched = with_customer_name(watch_list.select("customer_id"), shippers).select("customer_name").distinct()
    return top.join(watched.withColumn("_watched", F.lit(True)), "customer_name", "left").withColumn(
        "on_watch_list", F.coalesce("_watched", F.lit(False))).drop("_watched")


def late_returner_recall(charges: DataFrame, shippers: DataFrame, planted: DataFrame) -> DataFrame:
    """How the late-return reports rank every known customer with closed detention, and which of them were ``planted``.

    Customers are told apart by id. The rank is taken over one row per customer, however many charges they have.
    """
    closed = charges.filter((F.col("charge_type") == DETENTION) & ~F.col("is_open") & (F.col("customer_id") != UNKNOWN))
    per = closed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("closed_cycles"), F.sum("charge_days").cast("decimal(20,0)").alias("_days"))
    ranked = per.withColumn("_mean", F.col("_days") / F.col("closed_cycles").cast("decimal(20,0)")).withColumn(
        "detention_rank", F.rank().over(Window.orderBy(F.col("_mean").desc())))
    streaks = late_return_streaks(charges, shippers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("late_streaks"))
    marked = planted.select("customer_id").distinct().withColumn("is_planted", F.lit(True))
    return ranked.join(marked, "customer_id", "left").join(streaks, "customer_id", "left").select(
        "customer_id", F.coalesce("is_planted", F.lit(False)).alias("is_planted"), "closed_cycles",
        F.round("_mean", 1).cast("decimal(6,1)").alias("avg_detention_days"), "detention_rank", F.coalesce("late_streaks", F.lit(0).cast("long")).alias("late_streaks"),
    )


def missing_event_reports(fact: DataFrame, shipments: DataFrame, voyages: DataFrame, as_of, grace_days: int = 3) -> DataFrame:
    """Events of a booking that nobody reported although they must have happened, with the port to ask for them.

    An event must have happened when a later one of the booking is reported, or, for loading and discharge, when the
    voyage's date lies at least ``grace_days`` before ``as_of``. Events are folded to one row of flags per booking before
    they meet the bookings.
    """
    seen = fact.filter(F.col("booking_ref").isNotNull()).groupBy("booking_ref").agg(
        *(F.bool_or(F.col("event_type") == t).alias(f"_{t}") for t in EVENT_TYPES))
    dates = voyages.select("voyage_no", F.to_date("departure_ts").alias("_LOAD_on"), F.to_date("arrival_ts").alias("_DISC_on"))
    booked = shipments.join(seen, "booking_ref", "left").join(dates, "voyage_no", "left").withColumn("_due", F.date_sub(F.lit(as_of), grace_days))

    def gap(i: int, event_type: str) -> F.Column:
        later = F.lit(False)
        for t in EVENT_TYPES[i + 1:]:
            later = later | F.coalesce(f"_{t}", F.lit(False))
        reason = F.when(F.coalesce(f"_{event_type}", F.lit(False)), F.lit(None)).when(later, "later event")
        if event_type in ("LOAD", "DISC"):
            reason = reason.when(F.col(f"_{event_type}_on") <= F.col("_due"), "voyage date")
        port = "origin_port" if event_type == "LOAD" else "destination_port"
        return F.struct(F.lit(event_type).alias("event_type"), reason.alias("reason"), F.col(port).alias("port_code"))

    gaps = F.array(*(gap(i, t) for i, t in enumerate(EVENT_TYPES)))
    return booked.select("booking_ref", "container_no", "customer_id", "voyage_no", F.inline(gaps)).filter(F.col("reason").isNotNull()).select(
        "booking_ref", "event_type", "reason", "port_code", "container_no", "customer_id", "voyage_no")


def mixed_up_members(shared: DataFrame, fact: DataFrame) -> DataFrame:
    """The dimension members that share a surrogate key (see `dimensions.shared_surrogate_keys`) and the events of each."""
    nobody = F.lit(UNKNOWN_CONTAINER["valid_from"])

    def member(dimension: str, column: str, valid_from: F.Column = nobody) -> F.Column:
        return F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("member"), valid_from.alias("_from"))

    members = F.array(
        member("container", "container_no", F.coalesce("version_from", nobody)), member("port", "port_code"),
        member("customer", "customer_id"), member("vessel", "vessel_id"),
    )
    events = fact.select(F.inline(members)).groupBy("dimension", "member", "_from").agg(F.count(F.lit(1)).alias("events"))
    return shared.withColumn("_from", F.coalesce("valid_from", nobody)).join(events, ["dimension", "member", "_from"], "left").select(
        "dimension", "member", "valid_from", F.coalesce("events", F.lit(0).cast("long")).alias("events"))


# Tables of a build that are compared row by row: their columns, and the column that names a row besides container and booking.
BUILD_TABLES = {
    "event fact": (FACT_COLUMNS, "event_id"),
    "quarantined cycles": (QUARANTINE_COLUMNS, "issue"),
    "charges": (CHARGE_COLUMNS, "charge_type"),
}


def row_differences(left: DataFrame, right: DataFrame, columns: list[str], names=("left", "right")) -> DataFrame:
    """Every row that one of two tables holds and the other lacks, with ``only_in``; null equals null, and copies count.

    Both tables go through one grouping, which adds up equal rows before the shuffle.
    """
    both = left.select(*columns, F.lit(1).alias("_n")).unionByName(right.select(*columns, F.lit(-1).alias("_n")))
    surplus = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    return surplus.select(*columns, F.when(F.col("_n") > 0, names[0]).otherwise(names[1]).alias("only_in"),
                          F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n"))).alias("_copy")).drop("_copy")


def build_differences(left: dict[str, DataFrame], right: dict[str, DataFrame], names=("left", "right")) -> DataFrame:
    """The row differences of two warehouse builds over the tables in `BUILD_TABLES`; equal builds give no row."""
    parts = []
    for table, (columns, item) in BUILD_TABLES.items():
        usd = F.col("charge_usd") if table == "charges" else F.lit(None)
        parts.append(row_differences(left[table], right[table], columns, names).select(
            F.lit(table).alias("table_name"), "only_in", "container_no", "booking_ref", F.col(item).alias("item"), usd.cast("decimal(12,2)").alias("charge_usd")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def median_pivot(df: DataFrame, rows: list[str], label: str, value: str, labels: list[str]) -> DataFrame:
    """Exact interpolated median of ``value`` per group of ``rows``, one column per label."""
    return df.groupBy(*rows).pivot(label, labels).agg(F.median(value).cast("double"))


def run_summary(run_log: DataFrame, since=None) -> DataFrame:
    """Per step since a time, with snapshot loads folded together: runs, rows, seconds and the lowest status."""
    log = run_log if since is None else run_log.filter(F.col("start_ts") >= F.lit(since))
    step = F.when(F.col("step_name").startswith("stage_") & (F.col("step_name") != "stage_events"), F.lit("stage_snapshots")) \
        .otherwise(F.col("step_name"))
    seconds = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))) / 1e6
    return log.groupBy(step.alias("step_name")).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        F.round(F.sum(seconds), 3).alias("seconds"),
        F.min("status").alias("status"),
    )


def recent_runs(run_log: DataFrame, n: int = 20, marks: dict[str, int | None] | None = None) -> DataFrame:
    """The latest ``n`` logged steps with counters and duration.

    Every row also shows the current high-water marks: the last batch that was loaded, staged and added to the fact.
    """
    marks = marks or {}
    named = {"loaded_batch": "raw_mark_candidate", "staged_batch": "stg_mark", "fact_batch": "fact_mark"}
    seconds = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))) / 1e6
    return run_log.orderBy(F.col("start_ts").desc(), F.col("step_no").desc()).limit(n).select(
        "run_id", "step_no", "step_name", "start_ts", "end_ts", F.round(seconds, 3).alias("seconds"),
        "rows_read", "rows_inserted", "rows_rejected", "status", "error_message",
        *(F.lit(marks.get(mark)).cast("long").alias(name) for name, mark in named.items()),
    )


def spot_check_charges(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """Match each hand-priced case to one computed charge and report PASS or FAIL.

    ``cases`` has ``case_id, charge_type, container_type, charge_days,
    expected_usd``. Charges are first reduced to one representative per charge
    type, container type and day count (the smallest container number and
    cycle), so the match never pairs a case with every charge of its kind.
    Cases with no matching charge do not appear.
    """
    keys = ["charge_type", "container_type", "charge_days"]
    pick = charges.groupBy(*keys).agg(
        F.min(F.struct("container_no", "cycle_no", "charge_usd")).alias("_c")
    )
    return cases.join(pick, keys, "inner").select(
        "case_id", *keys, F.col("expected_usd").cast("decimal(12,2)").alias("expected_usd"),
        F.col("_c.container_no").alias("container_no"), F.col("_c.cycle_no").alias("cycle_no"),
        F.col("_c.charge_usd").alias("charge_usd"),
        F.when(F.col("_c.charge_usd") == F.col("expected_usd"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
    )


# Reject reasons of staging and the error type that each of them shows.
ERROR_OF_REASON = {
    MISSING_KEY: "missing_key", INVALID_TIMESTAMP: "invalid_timestamp", INVALID_EVENT_TYPE: "invalid_event_type",
    DUPLICATE_IN_BATCH: "duplicate_event", DUPLICATE_OF_LOADED: "duplicate_event",
}


def staging_detections(rejected: DataFrame) -> DataFrame:
    """``error_type, id`` of every refused line; the id is the event's."""
    kinds = F.create_map(*(F.lit(text) for pair in ERROR_OF_REASON.items() for text in pair))
    return rejected.select(kinds[F.col("reject_reason")].alias("error_type"), code("event_id").alias("id"))


def error_detections(rejected: DataFrame, staged: DataFrame, fact: DataFrame, cycles: DataFrame, as_of) -> DataFrame:
    """``error_type, id`` of every error that staging, the container check, the fact or the cycles show.

    Errors of a line carry its event id; errors of a cycle carry ``<container>:<booking>``. A missing return shows once a
    container has been out for as long as the quality checks allow.
    """
    def found(rows: DataFrame, error_type: str, key) -> DataFrame:
        return rows.select(F.lit(error_type).alias("error_type"), key.alias("id"))

    cycle, event = F.concat_ws(":", "container_no", "booking_ref"), F.col("event_id")
    out = cycles.filter(F.col("exclude_reason").isNull() & F.col("gtin_ts").isNull() & (F.to_date("gtot_ts") <= F.date_sub(F.lit(as_of), STALE_DAYS)))
    return (
        staging_detections(rejected)
        .unionByName(found(staged.filter(~is_valid_container_no("container_no")), "bad_check_digit", event))
        .unionByName(found(fact.filter(F.col("port_code") == UNKNOWN), "unknown_port", event))
        .unionByName(found(quarantine_cycles(cycles).filter("issue = 'GTOT before DISC'"), "out_of_order", cycle))
        .unionByName(found(out, "missing_gtin", cycle))
    )


def recall(injected: DataFrame, detected: DataFrame) -> DataFrame:
    """Per error type, distinct injected ids against those among them that were detected.

    Both inputs have ``error_type`` and ``id``; ``recall_pct`` is detected over
    injected, in percent with one decimal.
    """
    inj = injected.select("error_type", "id").distinct()
    det = detected.select("error_type", "id").distinct().withColumn("_hit", F.lit(True))
    j = inj.join(det, ["error_type", "id"], "left")
    return j.groupBy("error_type").agg(
        F.count(F.lit(1)).cast("long").alias("injected"),
        F.count_if(F.col("_hit")).cast("long").alias("detected"),
    ).withColumn(
        "recall_pct", F.round(F.col("detected").cast("decimal(20,0)") * 100 / F.col("injected"), 1).cast("decimal(5,1)")
    )


def file_outcomes(manifest: DataFrame, staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """For every loaded file its lines, and how many of them were staged and rejected; empty files have zeros."""
    def lines(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))

    counted = manifest.join(lines(staged, "rows_staged"), "source_file", "left").join(lines(rejected, "rows_rejected"), "source_file", "left")
    return counted.select("source_file", "file_date", F.col("row_count").alias("rows_read"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_staged", "rows_rejected")))
