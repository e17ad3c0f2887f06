"""Named jobs: each takes a Spark session and the folder of source tables and returns a DataFrame.

Reports run on :class:`~berth.plans.model.Model`, one lazy plan over the
source tables; given a :class:`~berth.plans.daily.Warehouse` in place of the
folder, they read what it has stored. Jobs about loading, gating or history build a stored warehouse
with :class:`~berth.plans.daily.Warehouse` in a fresh folder under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleanse, dimensions as dims, quality, rating
from ..schemas import CHARGE_COLUMNS, CHECK_COLUMNS, CYCLE_COLUMNS, FACT_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from ..sources import events as ev_src
from ..sources import tables as src
from ..sources.store import shared_folder
from . import accrual, analytics, audit, billing, marts
from .daily import Warehouse
from .model import Model, StoredModel, layers

INCREMENTAL_SPLIT = _dt.date(2026, 3, 31)


def new_warehouse(spark: SparkSession, folder: str, **kw) -> Warehouse:
    return Warehouse(spark, shared_folder(spark, "warehouse"), folder, **kw)


def _charges_out(df: DataFrame) -> DataFrame:
    return df.select(*CHARGE_COLUMNS)


def _latest_results(wh: Warehouse) -> DataFrame:
    return marts.latest_checks(wh.table("check_results")).select(*CHECK_COLUMNS)


# --- loading -------------------------------------------------------------------

def daily_load(spark, folder, until=None, as_of=None):
    return _charges_out(new_warehouse(spark, folder).daily_load(until=until, as_of=as_of))


def run_transform(spark, folder, as_of=None):
    wh = new_warehouse(spark, folder)
    wh.load_event_files()
    return _charges_out(wh.run_transform(as_of))


def reprice_as_of(spark, folder, as_of=_dt.date(2026, 4, 30)):
    """Load the warehouse, then reprice every charge at ``as_of`` without reloading or gating."""
    wh = new_warehouse(spark, folder)
    wh.daily_load()
    wh2 = Warehouse(spark, wh.root, folder)
    return _charges_out(wh2.reprice_at(as_of))


def load_event_files(spark, folder, until=None):
    wh = new_warehouse(spark, folder)
    wh.load_event_files(until)
    return wh.table("raw_events").select(*RAW_COLUMNS)


def backfill_event_files(spark, folder, from_date=_dt.date(2026, 2, 1), until=_dt.date(2026, 3, 31)):
    wh = new_warehouse(spark, folder)
    wh.load_event_files(until=until, from_date=from_date)
    return wh.table("raw_events").select(*RAW_COLUMNS)


def file_manifest(spark, folder, until=None):
    wh = new_warehouse(spark, folder)
    wh.load_event_files(until)
    return wh.table("file_manifest").select("source_file", "file_date", "received_at", "row_count")


def resume_after_failure(spark, folder):
    root = shared_folder(spark, "warehouse")
    first = Warehouse(spark, root, folder)
    try:
        first.daily_load(stop_after="stage_events")
    except Exception as exc:
        if "stopped after stage_events" not in str(exc):
            raise
    return _charges_out(Warehouse(spark, root, folder).daily_load())


def stage_events(spark, folder):
    return Model(spark, folder).staged


def rejected_events(spark, folder):
    return Model(spark, folder).rejected


def _stage(table):
    def job(spark, folder):
        return cleanse.type_snapshot(src.read_snapshot(spark, folder, table), table)
    job.__name__ = f"stage_{table}"
    job.__doc__ = f"Typed, normalised {table} snapshot."
    return job


stage_ports = _stage("ports")
stage_shippers = _stage("shippers")
stage_vessels = _stage("vessels")
stage_containers = _stage("containers")
stage_container_changes = _stage("container_changes")
stage_voyages = _stage("voyages")
stage_shipments = _stage("shipments")
stage_tariff_tiers = _stage("tariff_tiers")


# --- dimensions and fact ----------------------------------------------------------

def load_dimensions(spark, folder):
    return Model(spark, folder).container_dim


def calendar_days(spark, folder):
    return Model(spark, folder).calendar


def port_dimension(spark, folder):
    return Model(spark, folder).dimension("ports")


def shipper_dimension(spark, folder):
    return Model(spark, folder).dimension("shippers")


def vessel_dimension(spark, folder):
    return Model(spark, folder).dimension("vessels")


def tariff_dimension(spark, folder):
    return Model(spark, folder).dimension("tariff_tiers").drop("updated_at")


def load_event_fact(spark, folder):
    return Model(spark, folder).fact.select(*FACT_COLUMNS)


def event_cycles(spark, folder):
    return Model(spark, folder).cycles.select(*CYCLE_COLUMNS)


def calculate_charges(spark, folder, as_of=None):
    return _charges_out(Model(spark, folder).charges(as_of))


def unpriced_clocks(spark, folder, as_of=None):
    m = Model(spark, folder)
    return rating.unpriced_clocks(m.clocks(as_of), m.snapshot("tariff_tiers"))


def charge_crosscheck(spark, folder, as_of=None):
    m = Model(spark, folder)
    return rating.charge_crosscheck(m.charges(as_of), m.snapshot("tariff_tiers"))


def constraint_violations(spark, folder):
    m = Model(spark, folder)
    staged = {t: m.snapshot(t) for t in src.SNAPSHOT_COLUMNS}
    return dims.constraint_violations(staged, m.container_dim, m.fact)


def cycle_quarantine(spark, folder):
    return Model(spark, folder).quarantine.select(*QUARANTINE_COLUMNS)


def container_id_audit(spark, folder):
    return quality.audit_container_ids(Model(spark, folder).staged)


# --- quality and pipeline-backed reports --------------------------------------------

def run_quality_checks(spark, folder, as_of=None):
    wh = new_warehouse(spark, folder)
    wh.daily_load(as_of=as_of)
    return _latest_results(wh)


def latest_checks(spark, folder, as_of=None):
    wh = new_warehouse(spark, folder)
    wh.daily_load(as_of=as_of)
    Warehouse(spark, wh.root, folder).daily_load(as_of=as_of)
    return _latest_results(Warehouse(spark, wh.root, folder))


def late_event_release(spark, folder, split=INCREMENTAL_SPLIT):
    wh = new_warehouse(spark, folder)
    wh.daily_load(until=split)
    snap = wh.store.segments("quarantine")
    second = Warehouse(spark, wh.root, folder)
    second.daily_load()
    before = spark.read.parquet(snap[0]["path"]).select("container_no", "booking_ref", F.col("issue").alias("issue_before"))
    after = second.table("quarantine").select("container_no", "booking_ref")
    keys = (before["container_no"] == after["container_no"]) & before["booking_ref"].eqNullSafe(after["booking_ref"])
    return before.join(after, keys, "left_anti")


def reconcile_loads(spark, folder, split=INCREMENTAL_SPLIT):
    full = new_warehouse(spark, folder)
    full.daily_load()
    inc = new_warehouse(spark, folder)
    inc.daily_load(until=split)
    inc = Warehouse(spark, inc.root, folder)
    inc.daily_load()

    def measures(wh: Warehouse, col: str) -> DataFrame:
        charges = wh.table("dd_charges")
        parts = [
            wh.table("staged_events").agg(F.count(F.lit(1)).cast("decimal(20,2)").alias(col)).withColumn("measure", F.lit("staged events")),
            wh.table("rejected_events").agg(F.count(F.lit(1)).cast("decimal(20,2)").alias(col)).withColumn("measure", F.lit("rejected events")),
            charges.agg(F.count(F.lit(1)).cast("decimal(20,2)").alias(col)).withColumn("measure", F.lit("charge rows")),
            charges.agg(F.coalesce(F.sum("charge_usd"), F.lit(0)).cast("decimal(20,2)").alias(col)).withColumn("measure", F.lit("charge usd")),
            wh.table("quarantine").agg(F.count(F.lit(1)).cast("decimal(20,2)").alias(col)).withColumn("measure", F.lit("quarantined cycles")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return measures(full, "full_value").join(measures(inc, "incremental_value"), "measure").select(
        "measure", "full_value", "incremental_value")


def charge_adjustments(spark, folder, split=_dt.date(2026, 5, 31)):
    """What the daily run over all files changes in the charges published by the run up to ``split``."""
    wh = new_warehouse(spark, folder)
    before = wh.daily_load(until=split)
    return accrual.charge_adjustments(before, wh.daily_load())


def issue_invoices(spark, folder, as_of=None):
    """Load the warehouse and bill its closed charges."""
    wh = new_warehouse(spark, folder)
    wh.daily_load(as_of=as_of)
    return billing.issue_invoices(wh)


def refresh_reports(wh: Warehouse) -> DataFrame:
    """Replace the stored report tables with what the warehouse holds now, in one commit; a row per table.

    Only committed tables are read, so files that have landed but are not loaded change nothing.
    """
    m = StoredModel(wh)
    tables = {
        "exposure_mart": _mart(m).select(*marts.EXPOSURE_MART_COLUMNS),
        "date_mart": marts.date_mart(m.calendar, m.charges()),
        "latest_checks": _latest_results(wh),
        "quarantine_summary": marts.quarantine_summary(m.quarantine),
    }
    written = {name: wh.store.write_segment(f"report_{name}", table, wh.run_id) for name, table in tables.items()}
    wh.store.commit({f"report_{name}": {"mode": "replace", "segments": [segment]} for name, segment in written.items()})
    usd = F.coalesce(F.sum("charge_usd"), F.lit(0)).cast("decimal(18,2)")
    rows = [
        wh.table(f"report_{name}")
        .agg(F.count(F.lit(1)).alias("row_count"), (usd if name == "exposure_mart" else F.lit(None).cast("decimal(18,2)")).alias("total_usd"))
        .select(F.lit(name).alias("report"), "row_count", "total_usd")
        for name in tables
    ]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


def publish_reports(spark, folder):
    wh = new_warehouse(spark, folder)
    wh.daily_load()
    return refresh_reports(wh)


def layer_census(spark, folder, as_of=None):
    wh = new_warehouse(spark, folder)
    wh.daily_load(as_of=as_of)
    t = wh.table
    mart = marts.exposure_mart(t("dd_charges"), t("dim_container"), t("stg_shippers"), t("stg_ports"))
    return audit.layer_census({
        "raw events": t("raw_events"), "staged events": t("staged_events"), "rejected events": t("rejected_events"),
        "event fact": t("event_fact"), "container versions": dims.without_unknown(t("dim_container"), "container_sk"),
        "charges": t("dd_charges"), "quarantined cycles": t("quarantine"), "exposure mart": mart,
    })


def quality_kpis(spark, folder, as_of=None):
    wh = new_warehouse(spark, folder)
    wh.daily_load(as_of=as_of)
    return marts.quality_kpis(_latest_results(wh), wh.table("quarantine"))


def run_summary(spark, folder, since=None):
    wh = new_warehouse(spark, folder)
    wh.daily_load()
    return audit.run_summary(wh.table("run_log"), since)


def recent_runs(spark, folder, n=20):
    wh = new_warehouse(spark, folder)
    wh.daily_load()
    wh2 = Warehouse(spark, wh.root, folder)
    wh2.daily_load()
    return audit.recent_runs(wh2.table("run_log"), n, {name: wh2.store.mark(name) for name in ("raw_mark_candidate", "stg_mark", "fact_mark")})


# --- analytics -------------------------------------------------------------------------

def top_customers_by_port(spark, folder, as_of=None, k=3):
    m = layers(spark, folder)
    return analytics.top_customers_by_port(m.charges(as_of), m.snapshot("shippers"), m.snapshot("ports"), k)


def running_exposure(spark, folder, as_of=None, top_n=5):
    m = layers(spark, folder)
    return analytics.running_exposure(m.charges(as_of), m.snapshot("shippers"), top_n)


def idle_time_by_port(spark, folder):
    return analytics.idle_time_by_port(layers(spark, folder).fact)


def late_return_streaks(spark, folder, as_of=None):
    m = layers(spark, folder)
    return analytics.late_return_streaks(m.charges(as_of), m.snapshot("shippers"))


def month_over_month_by_port(spark, folder, as_of=None):
    return analytics.month_over_month_by_port(layers(spark, folder).charges(as_of))


def impossible_sequences(spark, folder):
    return analytics.impossible_sequences(layers(spark, folder).fact)


def sequence_check(spark, folder):
    return analytics.sequence_check(layers(spark, folder).fact)


def early_gate_outs(spark, folder, n=10):
    return analytics.early_gate_outs(layers(spark, folder).fact, n)


def dwell_quantiles_by_port(spark, folder):
    return analytics.dwell_quantiles_by_port(layers(spark, folder).cycles)


def median_charge_days_pivot(spark, folder, as_of=None):
    return analytics.median_charge_days_pivot(layers(spark, folder).charges(as_of))


# --- marts and dashboard ------------------------------------------------------------------

def _mart(m: Model, as_of=None) -> DataFrame:
    return marts.exposure_mart(m.charges(as_of), m.container_dim, m.snapshot("shippers"), m.snapshot("ports"))


def exposure_mart(spark, folder, as_of=None):
    return _mart(layers(spark, folder), as_of).select(*marts.EXPOSURE_MART_COLUMNS)


def date_mart(spark, folder, as_of=None):
    m = layers(spark, folder)
    return marts.date_mart(m.calendar, m.charges(as_of))


def quarantine_summary(spark, folder, total=False):
    return marts.quarantine_summary(layers(spark, folder).quarantine, total)


def measures_by_slice(spark, folder, as_of=None):
    return marts.measures_by_slice(_mart(layers(spark, folder), as_of))


def slicer_selections(spark, folder, as_of=None):
    return marts.slicer_selections(_mart(layers(spark, folder), as_of))


def daily_accrual(spark, folder, as_of=None):
    m = layers(spark, folder)
    return accrual.daily_accrual(m.charges(as_of), m.snapshot("tariff_tiers"))


def monthly_measures(spark, folder, as_of=None):
    m = layers(spark, folder)
    return marts.monthly_measures(marts.measured_charges(m.charges(as_of)), marts.date_mart(m.calendar, m.charges(as_of)))


def exposure_kpis(spark, folder, as_of=None):
    return marts.exposure_kpis(marts.measured_charges(layers(spark, folder).charges(as_of)))


def exposure_by_month(spark, folder, as_of=None):
    return marts.exposure_by_month(marts.measured_charges(layers(spark, folder).charges(as_of)))


def exposure_by_port(spark, folder, as_of=None):
    return marts.exposure_by_port(_mart(layers(spark, folder), as_of))


def top_customers(spark, folder, as_of=None, n=10):
    return marts.top_customers(_mart(layers(spark, folder), as_of), n)


def late_returner_profile(spark, folder, as_of=None):
    return marts.late_returner_profile(_mart(layers(spark, folder), as_of))


# --- audits -------------------------------------------------------------------------------

def reject_summary(spark, folder):
    return audit.reject_summary(layers(spark, folder).rejected)


def scd2_audit(spark, folder):
    return audit.scd2_audit(layers(spark, folder).container_dim)


def version_history(spark, folder, container_no=None):
    return audit.version_history(layers(spark, folder).container_dim, container_no)


def unknown_member_counts(spark, folder):
    return audit.unknown_member_counts(layers(spark, folder).fact)


def missing_event_reports(spark, folder, as_of=None, grace_days=3):
    m = layers(spark, folder)
    return audit.missing_event_reports(m.fact, m.snapshot("shipments"), m.snapshot("voyages"), m.as_of(as_of), grace_days)


def late_arrivals(spark, folder):
    return audit.late_arrivals(layers(spark, folder).staged)


def event_profile(spark, folder):
    return audit.event_profile(layers(spark, folder).fact)


def container_timeline(spark, folder, container_no=None):
    m = layers(spark, folder)
    return audit.container_timeline(m.fact, m.container_dim, container_no)


def charge_summary(spark, folder, as_of=None):
    return audit.charge_summary(layers(spark, folder).charges(as_of))


def slowest_returners(spark, folder, as_of=None, n=10, watch_list=None):
    m = layers(spark, folder)
    return audit.slowest_returners(m.charges(as_of), m.snapshot("shippers"), n, watch_list)
