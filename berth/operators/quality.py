"""Data-quality checks, the cycle quarantine and the gate that stops a load on a failed error check."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.iso6346 import expected_check_digit, is_valid_container_no
from ..functions.timecalc import boundaries
from ..schemas import CHECK_COLUMNS, QUARANTINE_COLUMNS


class QualityGateError(RuntimeError):
    """Raised after results are stored when an error-severity check failed."""


# --- quarantine ------------------------------------------------------------

def quarantine_issue():
    """First issue of a cycle, or null: no DISC, GTOT before DISC, GTIN before GTOT, GTIN without GTOT."""
    return (
        F.when(F.col("disc_ts").isNull(), F.lit("no DISC event"))
        .when(F.col("gtot_ts") < F.col("disc_ts"), F.lit("GTOT before DISC"))
        .when(F.col("gtin_ts") < F.col("gtot_ts"), F.lit("GTIN before GTOT"))
        .when(F.col("gtin_ts").isNotNull() & F.col("gtot_ts").isNull(), F.lit("GTIN without GTOT"))
    )


def quarantine_cycles(cycles: DataFrame) -> DataFrame:
    """Broken cycles with their first issue; rebuilt from all cycles each run so late events release them."""
    return cycles.withColumn("issue", quarantine_issue()).filter(F.col("issue").isNotNull()).select(*QUARANTINE_COLUMNS)


# --- container number audit ------------------------------------------------

def audit_container_ids(staged: DataFrame, col: str = "container_no") -> DataFrame:
    """Per distinct container number: staged events, expected check digit and validity.

    Events are counted first and the digit computed once per number.
    """
    counts = staged.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    return counts.select(
        col, "event_count", expected_check_digit(col).alias("expected_digit"), is_valid_container_no(col).alias("is_valid")
    )


# --- checks ----------------------------------------------------------------

ERROR, WARNING = "error", "warning"

CHECK_NAMES = [
    ("raw = staging + rejected", ERROR),
    ("staging = warehouse fact", ERROR),
    ("duplicate event_id in fact", ERROR),
    ("charge days below 1", ERROR),
    ("charge vs independent formula", ERROR),
    ("rows rejected in staging", WARNING),
    ("facts with unknown port", WARNING),
    ("events with invalid container check digit", WARNING),
    ("cycles quarantined: no DISC event", WARNING),
    ("cycles quarantined: GTOT before DISC", WARNING),
    ("cycles quarantined: GTIN without GTOT", WARNING),
    ("DISC with no GTOT after 60 days", WARNING),
    ("GTOT with no GTIN after 60 days", WARNING),
    ("hours since last staging load", WARNING),
]

STALE_DAYS = 60
STAGING_HOURS_THRESHOLD = 24


def run_checks(raw: DataFrame, staged: DataFrame, rejected: DataFrame, fact: DataFrame, cycles: DataFrame,
               charges: DataFrame, crosscheck: DataFrame, as_of, now: _dt.datetime,
               last_staged_at: DataFrame | None = None) -> DataFrame:
    """The fourteen checks as one row each: name, severity, failed rows, threshold and status.

    Each input table is scanned by one aggregate, and the one-row aggregates are
    combined without a join by stacking their values into rows. ``cycles`` are
    the labelled cycles (with their quarantine issue computed here).
    ``last_staged_at`` is a one-row frame with column ``ts`` (UTC) of the newest
    staged batch; without it the staging-hours check reports 0.
    """
    asof = F.lit(as_of).cast("date") if not isinstance(as_of, F.Column) else as_of
    stale = F.date_sub(asof, STALE_DAYS)
    def scalar(df: DataFrame, **aggs) -> dict:
        """Fields of a one-row aggregate, as scalar subqueries (one subquery per table, reused)."""
        sub = df.agg(F.struct(*[c.alias(k) for k, c in aggs.items()]).alias("s")).scalar()
        return {k: sub[k] for k in aggs}

    issue = quarantine_issue()
    valid = issue.isNull()
    v = {}
    v.update(scalar(raw, n_raw=F.count(F.lit(1))))
    v.update(scalar(staged, n_stg=F.count(F.lit(1))))
    v.update(scalar(rejected, n_rej=F.count(F.lit(1))))
    v.update(scalar(
        fact, n_fact=F.count(F.lit(1)), dup_ids=F.count(F.lit(1)) - F.count_distinct("event_id"),
        unknown_port=F.count_if(F.col("port_code") == "UNKNOWN"),
    ))
    v.update(scalar(charges, below_1=F.count_if(F.col("charge_days") < 1)))
    v.update(scalar(crosscheck, mismatches=F.coalesce(F.sum("mismatches"), F.lit(0))))
    v.update(scalar(
        audit_container_ids(staged),
        bad_digit=F.coalesce(F.sum(F.when(~F.col("is_valid"), F.col("event_count"))), F.lit(0)),
    ))
    v.update(scalar(
        cycles,
        q_nodisc=F.count_if(issue == "no DISC event"),
        q_gtot=F.count_if(issue == "GTOT before DISC"),
        q_nogtot=F.count_if(issue == "GTIN without GTOT"),
        stale_disc=F.count_if(valid & F.col("gtot_ts").isNull() & F.col("gtin_ts").isNull()
                              & (F.to_date("disc_ts") <= stale)),
        stale_gtot=F.count_if(valid & F.col("gtot_ts").isNotNull() & F.col("gtin_ts").isNull()
                              & (F.to_date("gtot_ts") <= stale)),
    ))
    if last_staged_at is None:
        v["hours"] = F.lit(0).cast("long")
    else:
        utc = now.astimezone(_dt.timezone.utc) if now.tzinfo else now  # a zoneless time is UTC
        now_ntz = F.lit(utc.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        newest = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.max("ts").cast("timestamp_ntz"))
        newest = last_staged_at.agg(newest.alias("ts")).scalar()
        v["hours"] = F.coalesce(boundaries("HOUR", newest, now_ntz), F.lit(0))
    one = staged.sparkSession.range(1).select(*[c.alias(k) for k, c in v.items()])
    values = [
        ("raw = staging + rejected", ERROR, F.abs(F.col("n_raw") - F.col("n_stg") - F.col("n_rej")), F.lit(0)),
        ("staging = warehouse fact", ERROR, F.abs(F.col("n_stg") - F.col("n_fact")), F.lit(0)),
        ("duplicate event_id in fact", ERROR, F.col("dup_ids"), F.lit(0)),
        ("charge days below 1", ERROR, F.col("below_1"), F.lit(0)),
        ("charge vs independent formula", ERROR, F.col("mismatches"), F.lit(0)),
        ("rows rejected in staging", WARNING, F.col("n_rej"), F.floor(F.col("n_raw") * F.lit(0.02))),
        ("facts with unknown port", WARNING, F.col("unknown_port"), F.lit(0)),
        ("events with invalid container check digit", WARNING, F.col("bad_digit"), F.lit(0)),
        ("cycles quarantined: no DISC event", WARNING, F.col("q_nodisc"), F.lit(0)),
        ("cycles quarantined: GTOT before DISC", WARNING, F.col("q_gtot"), F.lit(0)),
        ("cycles quarantined: GTIN without GTOT", WARNING, F.col("q_nogtot"), F.lit(0)),
        ("DISC with no GTOT after 60 days", WARNING, F.col("stale_disc"), F.lit(0)),
        ("GTOT with no GTIN after 60 days", WARNING, F.col("stale_gtot"), F.lit(0)),
        ("hours since last staging load", WARNING, F.col("hours"), F.lit(STAGING_HOURS_THRESHOLD)),
    ]
    rows = F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.lit(s).alias("severity"),
                 v.cast("long").alias("failed_rows"), t.cast("long").alias("threshold"))
        for n, s, v, t in values
    ])
    out = one.select(F.inline(rows))
    status = F.when(F.col("failed_rows") <= F.col("threshold"), F.lit("pass")).otherwise(F.lit("fail"))
    return out.withColumn("status", status).select(*CHECK_COLUMNS)


def quality_gate(results: DataFrame, fail_on_error: bool = True) -> dict:
    """Count failures of stored results (one small aggregate); raise when an error check failed."""
    row = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if((F.col("status") == "fail") & (F.col("severity") == ERROR)).alias("error_fails"),
    ).first()
    summary = {"checks": row["checks"], "failed": row["failed"], "error_fails": row["error_fails"]}
    if fail_on_error and summary["error_fails"]:
        raise QualityGateError(f"{summary['error_fails']} error-level data quality check(s) failed")
    return summary
