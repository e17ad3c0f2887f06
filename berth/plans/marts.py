"""Reporting marts, measures by slice and the dashboard's tables.

The exposure mart flattens each charge with its container version, customer,
port and start date; every dashboard table is an aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as K
from ..functions.timecalc import year_month
from ..schemas import UNKNOWN

EXPOSURE_MART_COLUMNS = [
    "container_no", "booking_ref", "cycle_no", "charge_type", "container_type", "owner_type", "customer_id",
    "customer_name", "segment", "port_code", "port_name", "country", "start_date", "year_month", "charge_days",
    "charge_usd", "is_open", "over_free_time", "as_of_date",
]


def exposure_mart(charges: DataFrame, container_dim: DataFrame, shippers: DataFrame, ports: DataFrame) -> DataFrame:
    """One row per charge with version, customer and port attributes; misses show the unknown member's values."""
    versions = container_dim.filter(F.col("container_sk") != -1).select(
        F.col("container_no").alias("_cno"), F.col("valid_from").alias("_vf"),
        F.col("container_type").alias("_vtype"), F.col("owner_type"),
    )
    m = charges.join(
        versions, (F.col("container_no") == F.col("_cno")) & (F.col("version_from") == F.col("_vf")), "left"
    )
    cust = shippers.select(F.col("customer_id").alias("_cid"), F.col("customer_name").alias("_cname"), F.col("segment").alias("_seg"))
    m = m.join(cust, F.col("customer_id") == F.col("_cid"), "left")
    prt = ports.select(F.col("port_code").alias("_pc"), F.col("port_name").alias("_pname"), F.col("country").alias("_ctry"))
    m = m.join(prt, F.col("port_code") == F.col("_pc"), "left")
    found_c, found_p = F.col("_cid").isNotNull(), F.col("_pc").isNotNull()
    return m.select(
        "container_no", "booking_ref", "cycle_no", "charge_type",
        F.coalesce(F.col("_vtype"), F.col("container_type")).alias("container_type"),
        F.coalesce(F.col("owner_type"), F.lit(UNKNOWN)).alias("owner_type"),
        F.when(found_c, F.col("customer_id")).otherwise(F.lit(UNKNOWN)).alias("customer_id"),
        F.when(found_c, F.col("_cname")).otherwise(F.lit("Unknown")).alias("customer_name"),
        F.when(found_c, F.col("_seg")).otherwise(F.lit("Unknown")).alias("segment"),
        F.when(found_p, F.col("port_code")).otherwise(F.lit(UNKNOWN)).alias("port_code"),
        F.when(found_p, F.col("_pname")).otherwise(F.lit("Unknown")).alias("port_name"),
        F.when(found_p, F.col("_ctry")).otherwise(F.lit("XX")).alias("country"),
        "start_date", year_month("start_date").alias("year_month"), "charge_days", "charge_usd",
        F.col("is_open").cast("int").alias("is_open"),
        (F.col("charge_usd") > 0).cast("int").alias("over_free_time"),
        "as_of_date",
    )


def measured_charges(charges: DataFrame) -> DataFrame:
    """Charges with the columns that measures read, for tables that name no version, customer or port."""
    return charges.select(
        "charge_type", "charge_days", "charge_usd", year_month("start_date").alias("year_month"),
        F.col("is_open").cast("int").alias("is_open"), (F.col("charge_usd") > 0).cast("int").alias("over_free_time"),
    )


DATE_MART_COLUMNS = [
    "date_key", "full_date", "day_of_month", "day_name", "is_weekend", "month_no", "month_name", "year_month",
    "quarter_no", "year_no",
]


def date_mart(calendar: DataFrame, charges: DataFrame) -> DataFrame:
    """Calendar days from the first of the earliest charge month to the end of the ``as_of`` month.

    The bounds are one scalar subquery over the charges; empty when there are none.
    """
    b = charges.agg(F.struct(
        F.trunc(F.min("start_date"), "month").alias("lo"), F.last_day(F.max("as_of_date")).alias("hi"),
    )).scalar()
    days = calendar.filter((F.col("full_date") >= b["lo"]) & (F.col("full_date") <= b["hi"]) & (F.col("date_key") != -1))
    return days.withColumn("is_weekend", F.col("is_weekend").cast("int")).select(*DATE_MART_COLUMNS)


def latest_checks(results: DataFrame, errors_only: bool = False) -> DataFrame:
    """Check rows of the newest quality run only (by ``dq_run_id``)."""
    newest = results.agg(F.max("dq_run_id")).scalar()
    out = results.filter(F.col("dq_run_id") == newest)
    if errors_only:
        out = out.filter(F.col("severity") == "error")
    return out


def quarantine_summary(quarantine: DataFrame, total: bool = False) -> DataFrame:
    """Quarantined cycles per issue present; with ``total`` a 'TOTAL' row over all of them."""
    per_issue = quarantine.groupBy("issue").agg(F.count(F.lit(1)).cast("long").alias("cycles"))
    if not total:
        return per_issue
    rolled = quarantine.rollup("issue").agg(F.count(F.lit(1)).cast("long").alias("cycles"), F.grouping("issue").alias("_g"))
    return rolled.select(F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("issue")).alias("issue"), "cycles")


# --- measures and dashboard tables --------------------------------------------

def measure_table(mart: DataFrame, by: list[str], measures=None) -> DataFrame:
    """Evaluate measures (functions of :mod:`berth.functions.measures`) per group of ``by``."""
    ms = [m() for m in (measures or K.ALL_MEASURES)]
    return mart.groupBy(*by).agg(*ms) if by else mart.agg(*ms)


def measures_by_slice(mart: DataFrame) -> DataFrame:
    return measure_table(mart, ["charge_type", "container_type", "segment"], [
        K.total_usd, K.demurrage_usd, K.detention_usd, K.open_exposure_usd, K.charge_cycles,
        K.cycles_over_free_time, K.share_over_free_time, K.avg_closed_detention_days, K.closed_detention_cycles,
    ])


def slicer_selections(mart: DataFrame) -> DataFrame:
    """The measures for every setting of the slicers on charge type, container type and segment; null is unset.

    Demurrage and detention measures name their own charge type, so they ignore that slicer and obey the other two.
    """
    slicers = ["charge_type", "container_type", "segment"]
    own_type = [K.demurrage_usd, K.detention_usd, K.avg_closed_detention_days, K.closed_detention_cycles]
    sliced = [K.total_usd, K.open_exposure_usd, K.charge_cycles, K.cycles_over_free_time, K.share_over_free_time]

    def settings(by: list[str], measures) -> DataFrame:
        flags = [F.grouping(c).alias(f"_unset_{c}") for c in by]
        cube = mart.cube(*by).agg(*[m() for m in measures], *flags)
        # A null that is a value and not an unset slicer cannot be selected.
        for c in by:
            cube = cube.filter((F.col(f"_unset_{c}") == 1) | F.col(c).isNotNull())
        return cube.drop(*(f"_unset_{c}" for c in by))

    own = settings(slicers[1:], own_type).withColumnsRenamed({c: f"_{c}" for c in slicers[1:]})
    return settings(slicers, sliced).join(
        own, F.col("container_type").eqNullSafe(F.col("_container_type")) & F.col("segment").eqNullSafe(F.col("_segment"))
    ).select(
        *slicers, "total_usd", "demurrage_usd", "detention_usd", "open_exposure_usd", "charge_cycles", "cycles_over_free_time",
        "share_over_free_time", "avg_closed_detention_days", "closed_detention_cycles",
    )


def exposure_kpis(mart: DataFrame) -> DataFrame:
    return measure_table(mart, [], [K.total_usd, K.demurrage_usd, K.detention_usd, K.open_exposure_usd,
                                    K.share_over_free_time])


def exposure_by_month(mart: DataFrame) -> DataFrame:
    return measure_table(mart, ["year_month"], [K.demurrage_usd, K.detention_usd, K.total_usd])


def exposure_by_port(mart: DataFrame) -> DataFrame:
    return measure_table(mart, ["port_name"], [K.total_usd])


def top_customers(mart: DataFrame, n: int = 10) -> DataFrame:
    """Customer names by total charges, rank with ties, ranks up to ``n``.

    A distributed top-k finds the ``n``-th largest total; only names at or
    above it are ranked, so the final single-group rank sees ``n`` rows plus ties.
    """
    totals = measure_table(mart, ["customer_name"], [K.total_usd])
    nth = totals.select("total_usd").orderBy(F.col("total_usd").desc()).limit(n).agg(F.min("total_usd")).scalar()
    kept = totals.filter(F.col("total_usd") >= nth)
    ranked = kept.withColumn("rnk", F.rank().over(Window.orderBy(F.col("total_usd").desc())).cast("int"))
    return ranked.filter(F.col("rnk") <= n).select("customer_name", "total_usd", "rnk")


def late_returner_profile(mart: DataFrame) -> DataFrame:
    return measure_table(mart, ["customer_name"], [
        K.avg_closed_detention_days, K.detention_usd, K.closed_detention_cycles, K.charge_cycles,
    ])


def monthly_measures(mart: DataFrame, report_calendar: DataFrame) -> DataFrame:
    """Monthly totals on the report calendar with the previous calendar month and the change as a fraction."""
    months = report_calendar.select("year_month").distinct()
    totals = mart.groupBy("year_month").agg(F.sum("charge_usd").cast("decimal(18,2)").alias("total_usd"))
    cur = months.join(totals, "year_month", "left")
    prev_key = F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), -1), "yyyy-MM")
    prev = cur.select(F.col("year_month").alias("_pm"), F.col("total_usd").alias("previous_month_usd"))
    out = cur.withColumn("_pm", prev_key).join(prev, "_pm", "left")
    change = F.try_divide(
        (F.coalesce(F.col("total_usd"), F.lit(0)) - F.col("previous_month_usd")).cast("double"),
        F.col("previous_month_usd").cast("double"),
    )
    return out.select(
        "year_month", "total_usd", "previous_month_usd",
        F.when(F.col("previous_month_usd") != 0, change).alias("mom_change"),
    )


def quality_kpis(latest: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Failed error and warning checks of the newest run (staging hours counted as passed) and quarantined cycles."""
    counted = latest.filter(F.col("check_name") != "hours since last staging load")
    q = quarantine.agg(F.count(F.lit(1)).cast("long")).scalar()
    return counted.agg(
        F.count_if((F.col("severity") == "error") & (F.col("status") == "fail")).cast("long").alias("error_checks_failed"),
        F.count_if((F.col("severity") == "warning") & (F.col("status") == "fail")).cast("long").alias("warning_checks_failed"),
    ).select("error_checks_failed", "warning_checks_failed", q.alias("quarantined_cycles"))
