"""Cycles and charge clocks.

A cycle is every DISC, GTOT and GTIN event of one container number and booking
(a null booking forms its own group per container); LOAD events and events of
unknown containers take no part. Its milestones are the earliest event of each
type, and its container version, customer and port come from the earliest
discharge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CYCLE_STORE_COLUMNS, DEMURRAGE, DETENTION, MILESTONES, UNKNOWN

NO_DISC = "no DISC event"
SEQUENCE_ERROR = "sequence error"


def build_cycles(fact: DataFrame, container_dim: DataFrame | None = None) -> DataFrame:
    """One row per container number and booking with milestone times and attributes of the earliest DISC.

    Milestone events are hash-partitioned on the container number once; that
    single exchange serves this aggregate and the numbering window after it.
    A container has a handful of bookings, so no partition grows with a key.
    The container type of the DISC version is read from the fact when it
    carries one, else looked up in ``container_dim`` after aggregating.
    """
    ev = fact.filter((F.col("container_no") != F.lit(UNKNOWN)) & F.col("event_type").isin(MILESTONES))
    has_type = "container_type" in fact.columns
    ev = ev.repartition("container_no")
    is_disc = F.col("event_type") == "DISC"
    cycles = ev.groupBy("container_no", "booking_ref").agg(
        F.min(F.when(is_disc, F.col("event_ts"))).alias("disc_ts"),
        F.min(F.when(F.col("event_type") == "GTOT", F.col("event_ts"))).alias("gtot_ts"),
        F.min(F.when(F.col("event_type") == "GTIN", F.col("event_ts"))).alias("gtin_ts"),
        F.min(F.when(is_disc, F.struct(
            F.col("event_ts").alias("ts"), F.col("event_id").alias("id"),
            F.col("version_from").alias("version_from"), F.col("customer_id").alias("customer_id"),
            F.col("port_code").alias("port_code"),
            (F.col("container_type") if has_type else F.lit(None).cast("string")).alias("container_type"),
        ))).alias("_disc"),
    )
    if has_type:
        cycles = cycles.withColumn("container_type", F.col("_disc.container_type"))
    else:
        types = container_dim.filter(F.col("container_sk") != -1).select(
            F.col("container_no").alias("_cno"), F.col("valid_from").alias("_vf"), "container_type"
        )
        cycles = cycles.join(
            types, (F.col("container_no") == F.col("_cno")) & (F.col("_disc.version_from") == F.col("_vf")), "left"
        )
    return cycles.select(
        "container_no", "booking_ref", "disc_ts", "gtot_ts", "gtin_ts", "container_type",
        F.col("_disc.customer_id").alias("customer_id"), F.col("_disc.port_code").alias("port_code"),
        F.col("_disc.version_from").alias("version_from"),
    )


def exclude_reason():
    """'no DISC event', else 'sequence error' when the milestones run backwards; equal times are valid."""
    return (
        F.when(F.col("disc_ts").isNull(), F.lit(NO_DISC))
        .when(
            (F.col("gtot_ts") < F.col("disc_ts"))
            | (F.col("gtin_ts") < F.col("gtot_ts"))
            | (F.col("gtin_ts").isNotNull() & F.col("gtot_ts").isNull()),
            F.lit(SEQUENCE_ERROR),
        )
    )


def label_and_number(cycles: DataFrame) -> DataFrame:
    """Add ``exclude_reason`` and number each container's valid cycles by discharge time, then booking, from 1.

    The numbering window is partitioned by container number; a container has a
    handful of cycles, so no window partition grows with the data.
    """
    labelled = cycles.withColumn("exclude_reason", exclude_reason())
    # Valid cycles sort first, so their numbers run 1, 2, ... regardless of excluded ones.
    w = Window.partitionBy("container_no").orderBy(F.col("exclude_reason").isNotNull(), "disc_ts", "booking_ref")
    return labelled.withColumn(
        "cycle_no", F.when(F.col("exclude_reason").isNull(), F.row_number().over(w)).cast("int")
    ).select(*CYCLE_STORE_COLUMNS)


def event_cycles(fact: DataFrame, container_dim: DataFrame | None = None) -> DataFrame:
    return label_and_number(build_cycles(fact, container_dim))


def default_as_of(fact: DataFrame):
    """Latest event date in the fact, as a scalar subquery column (planned once, no driver round trip)."""
    return fact.select(F.max(F.to_date("event_ts"))).scalar()


def charge_clocks(cycles: DataFrame, as_of) -> DataFrame:
    """Demurrage for every valid cycle, detention when there is a gate-out; open clocks end at ``as_of``.

    ``charge_days`` counts calendar days with the start day as day 1, and is
    below 1 when ``as_of`` precedes the start. ``as_of`` may be a date or a
    column (for example :func:`default_as_of`).
    """
    given = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("date")
    # Evaluated once per row set, so a scalar subquery runs once rather than once per use.
    valid = cycles.filter(F.col("exclude_reason").isNull()).withColumn("_as_of", given)
    asof = F.col("_as_of")
    disc_d, gtot_d, gtin_d = (F.to_date(c) for c in ("disc_ts", "gtot_ts", "gtin_ts"))
    clocks = F.array(
        F.struct(
            F.lit(DEMURRAGE).alias("charge_type"), disc_d.alias("start_date"),
            F.coalesce(gtot_d, asof).alias("end_date"), F.col("gtot_ts").isNull().alias("is_open"),
        ),
        F.struct(
            F.lit(DETENTION).alias("charge_type"), gtot_d.alias("start_date"),
            F.coalesce(gtin_d, asof).alias("end_date"), F.col("gtin_ts").isNull().alias("is_open"),
        ),
    )
    out = valid.select(
        "container_no", "cycle_no", "booking_ref", "container_type", "customer_id", "port_code", "version_from",
        F.inline(clocks), asof.alias("as_of_date"),
    ).filter(F.col("start_date").isNotNull())
    return out.withColumn("charge_days", (F.datediff("end_date", "start_date") + 1).cast("int")).drop("end_date")
