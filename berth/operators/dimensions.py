"""Dimensions: calendar, overwrite-in-place (type 1) upserts and the versioned container history (type 2).

Surrogate keys are 64-bit hashes of the natural key (and, for versions, the
start date), so they are the same in every run without a shared counter. The
unknown member has key -1. Two members whose hashes collide are found by
:func:`shared_surrogate_keys`, and no fact is loaded while there are any.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timecalc import date_key, year_month
from ..schemas import CONTAINER_DIM_COLUMNS, UNKNOWN

WAREHOUSE_START = _dt.date(2025, 1, 1)
WAREHOUSE_END = _dt.date(2027, 12, 31)

CALENDAR_COLUMNS = [
    "date_key", "full_date", "day_of_month", "day_name", "is_weekend", "week_of_year", "month_no", "month_name",
    "year_month", "quarter_no", "year_no",
]


# --- calendar --------------------------------------------------------------

def calendar_rows(days: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(col)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month_name"),
        year_month(d).alias("year_month"),
        F.quarter(d).alias("quarter_no"),
        F.year(d).alias("year_no"),
    )


def unknown_calendar_row(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(-1, _dt.date(1900, 1, 1), 1, "Unknown", False, 1, 1, "Unknown", "1900-01", 1, 1900)],
        "date_key int, full_date date, day_of_month int, day_name string, is_weekend boolean, week_of_year int, "
        "month_no int, month_name string, year_month string, quarter_no int, year_no int",
    )


def build_calendar(spark: SparkSession, staged: DataFrame | None = None, start=WAREHOUSE_START, end=WAREHOUSE_END,
                   ts_col: str = "event_ts") -> DataFrame:
    """One row per day from ``start`` to ``end``, widened to every event date in ``staged``, plus the unknown row.

    The bounds are a one-row aggregate; the days are generated from it with
    ``sequence``, so no data returns to the driver.
    """
    if staged is None:
        bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    else:
        bounds = staged.agg(
            F.least(F.lit(start), F.min(F.to_date(ts_col))).alias("lo"),
            F.greatest(F.lit(end), F.max(F.to_date(ts_col))).alias("hi"),
        )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_rows(days).unionByName(unknown_calendar_row(spark))


def add_missing_days(existing: DataFrame | None, wanted: DataFrame) -> DataFrame:
    """Calendar after a rerun: existing days stay, only missing days are inserted."""
    if existing is None:
        return wanted
    return existing.select(*CALENDAR_COLUMNS).unionByName(
        wanted.join(existing.select("date_key"), "date_key", "left_anti").select(*CALENDAR_COLUMNS)
    )


# --- type 1 ----------------------------------------------------------------

def surrogate_key(*cols) -> Column:
    """Stable 64-bit key of a natural key; never -1, which is reserved for the unknown member."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.when(h == -1, F.lit(-2).cast("long")).otherwise(h)


def scd1_upsert(target: DataFrame | None, source: DataFrame, keys: list[str], attrs: list[str], now,
                sk: str | None = None) -> DataFrame:
    """Insert new keys, overwrite rows whose attributes differ (null-safe), keep the rest, never delete.

    Rows keep their ``updated_at`` unless they changed. ``sk`` names an optional
    hashed surrogate key column. ``target`` may be None for a first load.
    """
    now_col = F.lit(now).cast("timestamp")
    src = source.select(*keys, *attrs)
    if target is None:
        out = src.withColumn("updated_at", now_col)
    else:
        t = target.select(*keys, *[F.col(a).alias(f"_t_{a}") for a in attrs], F.col("updated_at").alias("_t_updated"))
        s = src.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs], F.lit(True).alias("_in_src"))
        j = t.join(s, keys, "full_outer")
        changed = F.lit(False)
        for a in attrs:
            changed = changed | ~F.col(f"_t_{a}").eqNullSafe(F.col(f"_s_{a}"))
        in_src = F.coalesce(F.col("_in_src"), F.lit(False))
        in_tgt = F.col("_t_updated").isNotNull()
        take_src = in_src & (~in_tgt | changed)
        out = j.select(
            *keys,
            *[F.when(take_src, F.col(f"_s_{a}")).otherwise(F.col(f"_t_{a}")).alias(a) for a in attrs],
            F.when(take_src, now_col).otherwise(F.col("_t_updated")).alias("updated_at"),
        )
    if sk:
        out = out.select(surrogate_key(*keys).alias(sk), *keys, *attrs, "updated_at")
    return out


def with_unknown(dim: DataFrame, unknown: dict) -> DataFrame:
    """Add the unknown member (a literal row) to a dimension, unless it is already there."""
    spark = dim.sparkSession
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in dim.schema.fields])
    row = spark.createDataFrame([tuple(unknown.get(f.name) for f in dim.schema.fields)], nullable)
    key = dim.columns[0]
    return dim.filter(F.col(key) != F.lit(unknown[key])).unionByName(row)


# Unknown members: key -1, code UNKNOWN, name Unknown.
UNKNOWN_PORT = {"port_sk": -1, "port_code": UNKNOWN, "port_name": "Unknown", "country": "XX"}
UNKNOWN_CUSTOMER = {"customer_sk": -1, "customer_id": UNKNOWN, "customer_name": "Unknown", "segment": "Unknown"}
UNKNOWN_VESSEL = {"vessel_sk": -1, "vessel_id": UNKNOWN, "vessel_name": "Unknown", "imo_no": "0000000"}
UNKNOWN_CONTAINER = {
    "container_sk": -1, "container_no": UNKNOWN, "container_type": UNKNOWN, "owner_type": UNKNOWN,
    "valid_from": _dt.date(1900, 1, 1), "valid_to": None, "is_current": True,
}


def port_dimension(target, stage_ports, now):
    return scd1_upsert(target, stage_ports, ["port_code"], ["port_name", "country"], now, sk="port_sk")


def shipper_dimension(target, stage_shippers, now):
    return scd1_upsert(target, stage_shippers, ["customer_id"], ["customer_name", "segment"], now, sk="customer_sk")


def vessel_dimension(target, stage_vessels, now):
    return scd1_upsert(target, stage_vessels, ["vessel_id"], ["vessel_name", "imo_no"], now, sk="vessel_sk")


def tariff_dimension(target, stage_tariff, now):
    return scd1_upsert(target, stage_tariff, ["charge_type", "container_type", "from_day"], ["to_day", "rate_usd"], now)


def without_unknown(dim: DataFrame, sk: str) -> DataFrame:
    return dim.filter(F.col(sk) != F.lit(-1))


# --- type 2: container history ----------------------------------------------

VERSION_ATTRS = ["container_type", "owner_type"]


def scd2_seed(dim: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Open a first version for containers the dimension has not seen; changes to known ones come only as changes."""
    first = snapshot.select(
        "container_no", *VERSION_ATTRS, F.col("effective_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    if dim is None:
        return first
    known = dim.filter(F.col("container_no") != F.lit(UNKNOWN)).select(
        "container_no", *VERSION_ATTRS, "valid_from", "valid_to", "is_current"
    )
    return known.unionByName(first.join(known.select("container_no").distinct(), "container_no", "left_anti"))


def scd2_apply(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply dated changes to the current versions in one window pass, without iterating.

    A change applies when its date is strictly later than the current version's
    start and it alters type or owner; it closes that version on its date.
    No-op, backdated and unknown-container changes are ignored, and A to B to A
    gives three versions. Because an ignored change always equals the version
    in force, "differs from the version in force" is the same as "differs from
    the previous candidate row", which ``lag`` gives directly.
    """
    closed = versions.filter(~F.col("is_current"))
    current = versions.filter(F.col("is_current")).select("container_no", *VERSION_ATTRS, "valid_from")
    later = (
        changes.select("container_no", *VERSION_ATTRS, F.col("effective_date").alias("valid_from"))
        .join(current.select("container_no", F.col("valid_from").alias("_cur_from")), "container_no", "inner")
        .filter(F.col("valid_from") > F.col("_cur_from"))
        .drop("_cur_from")
    )
    w = Window.partitionBy("container_no").orderBy("valid_from")
    cand = current.withColumn("_rank", F.lit(0)).unionByName(later.withColumn("_rank", F.lit(1)))
    same = F.lit(True)
    for a in VERSION_ATTRS:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    kept = cand.withColumn("_same", F.coalesce(same, F.lit(False))).filter(~F.col("_same"))
    opened = (
        kept.withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select("container_no", *VERSION_ATTRS, "valid_from", "valid_to", "is_current")
    )
    return closed.select(*opened.columns).unionByName(opened)


def container_dimension(dim: DataFrame | None, containers: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned container dimension with hashed keys and the unknown member."""
    versions = scd2_apply(scd2_seed(dim, containers), changes)
    keyed = versions.select(surrogate_key("container_no", "valid_from").alias("container_sk"), *versions.columns)
    return with_unknown(keyed.select(*CONTAINER_DIM_COLUMNS), UNKNOWN_CONTAINER)


# --- constraints -----------------------------------------------------------

class SurrogateKeyCollision(RuntimeError):
    """Raised before facts are written when two members of a dimension share a surrogate key."""


# Per dimension: surrogate key and natural key.
MEMBER_KEYS = {
    "container": ("container_sk", "container_no"),
    "port": ("port_sk", "port_code"),
    "customer": ("customer_sk", "customer_id"),
    "vessel": ("vessel_sk", "vessel_id"),
}


def shared_surrogate_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Members (for containers: versions) that share a surrogate key with another member of the same dimension.

    ``dimensions`` maps the names in `MEMBER_KEYS` to tables. Keys that are equal in different dimensions are no collision.
    """
    members = None
    for name, (key, member) in MEMBER_KEYS.items():
        valid_from = F.col("valid_from") if name == "container" else F.lit(None).cast("date")
        part = dimensions[name].select(F.lit(name).alias("dimension"), F.col(key).alias("_sk"), F.col(member).alias("member"), valid_from.alias("valid_from"))
        members = part if members is None else members.unionByName(part)
    members = members.distinct()
    shared = members.groupBy("dimension", "_sk").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return members.join(shared, ["dimension", "_sk"], "left_semi").select("dimension", "member", "valid_from")


def count_duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row frame: rows whose key appears more than once."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
    )


def count_orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row frame: child rows whose reference is missing from the parent."""
    return (
        child.select(col).join(parent.select(F.col(parent_col).alias(col)).distinct(), col, "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
    )


def constraint_violations(staged: dict[str, DataFrame], container_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Checks storage does not enforce, one row each (zero included): duplicate keys, orphans, current versions."""
    keys = {
        "stage_ports": ["port_code"], "stage_shippers": ["customer_id"], "stage_vessels": ["vessel_id"],
        "stage_containers": ["container_no"], "stage_container_changes": ["container_no", "effective_date"],
        "stage_voyages": ["voyage_no"], "stage_shipments": ["booking_ref"],
        "stage_tariff_tiers": ["charge_type", "container_type", "from_day"],
    }
    parts = []
    for name, k in keys.items():
        table = name.removeprefix("stage_")
        parts.append(count_duplicate_rows(staged[table], k).select(F.lit(name).alias("table_name"),
                                                                    F.lit("duplicate key").alias("check_name"), "violations"))
    orphans = [
        ("stage_shipments", "orphan customer", "shipments", "customer_id", "shippers", "customer_id"),
        ("stage_shipments", "orphan container", "shipments", "container_no", "containers", "container_no"),
        ("stage_shipments", "orphan voyage", "shipments", "voyage_no", "voyages", "voyage_no"),
        ("stage_voyages", "orphan vessel", "voyages", "vessel_id", "vessels", "vessel_id"),
        ("stage_container_changes", "orphan change", "container_changes", "container_no", "containers", "container_no"),
    ]
    for table_name, check, child, col, parent, pcol in orphans:
        parts.append(count_orphans(staged[child], col, staged[parent], pcol).select(
            F.lit(table_name).alias("table_name"), F.lit(check).alias("check_name"), "violations"))
    current = (
        container_dim.filter(F.col("container_sk") != -1).filter("is_current")
        .groupBy("container_no").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
    )
    parts.append(current.select(F.lit("load_dimensions").alias("table_name"),
                                F.lit("several current versions").alias("check_name"), "violations"))
    dup = fact.agg((F.count(F.lit(1)) - F.count_distinct("event_id")).cast("long").alias("violations"))
    parts.append(dup.select(F.lit("load_event_fact").alias("table_name"),
                            F.lit("duplicate event_id").alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
