"""Pricing of charge clocks against progressive tariff tiers, and an independent closed-form cross-check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CHARGE_STORE_COLUMNS


def tier_arrays(tariff: DataFrame) -> DataFrame:
    """The tariff folded to one row per charge and container type holding its tiers as an array."""
    return tariff.groupBy("charge_type", "container_type").agg(
        F.collect_list(F.struct("from_day", "to_day", "rate_usd")).alias("tiers")
    )


def rate_tiers(clocks: DataFrame, tariff: DataFrame) -> DataFrame:
    """Price each clock: every tier of its charge and container type bills the days inside ``[from_day, to_day]``.

    A null ``to_day`` is unbounded. Zero-dollar rows stay; a clock with no tier
    gets no row (see :func:`unpriced_clocks`). The tariff folds to one small
    row per charge and container type, which is broadcast; the tiers are then
    summed inside each row, so pricing adds no shuffle of the clocks.
    """
    days = F.col("charge_days")

    def add_tier(acc, t):
        billed = F.greatest(F.lit(0), F.least(days, F.coalesce(t["to_day"], days)) - t["from_day"] + 1)
        return (acc + billed * t["rate_usd"]).cast("decimal(20,2)")

    priced = clocks.join(F.broadcast(tier_arrays(tariff)), ["charge_type", "container_type"], "inner")
    usd = F.aggregate("tiers", F.lit(0).cast("decimal(20,2)"), add_tier)
    return priced.withColumn("charge_usd", usd.cast("decimal(12,2)")).select(*CHARGE_STORE_COLUMNS)


def unpriced_clocks(clocks: DataFrame, tariff: DataFrame) -> DataFrame:
    """Clocks whose charge and container type match no tariff tier; with the charges they cover every clock once."""
    types = tariff.select("charge_type", "container_type").distinct()
    return clocks.join(F.broadcast(types), ["charge_type", "container_type"], "left_anti").select(
        "container_no", "cycle_no", "charge_type", "container_type", "start_date", "charge_days", "is_open"
    )


def closed_form_terms(tariff: DataFrame) -> DataFrame:
    """Per charge and container type with exactly three tiers: free days, middle-tier end and the two paid rates."""
    ranked = tariff.groupBy("charge_type", "container_type").agg(
        F.count(F.lit(1)).alias("_tiers"),
        F.sort_array(F.collect_list(F.struct("from_day", "to_day", "rate_usd"))).alias("_t"),
    )
    return ranked.filter(F.col("_tiers") == 3).select(
        "charge_type", "container_type",
        F.col("_t")[0]["to_day"].alias("free_days"),
        F.col("_t")[1]["to_day"].alias("mid_end"),
        F.col("_t")[1]["rate_usd"].alias("r2"),
        F.col("_t")[2]["rate_usd"].alias("r3"),
    )


def reprice_closed_form(charges: DataFrame, tariff: DataFrame) -> DataFrame:
    """Charges with ``expected_usd`` from the piecewise formula; only three-tier tariffs are checked."""
    terms = closed_form_terms(tariff)
    d = F.col("charge_days")
    expected = (
        F.when(d <= F.col("free_days"), F.lit(0))
        .when(d <= F.col("mid_end"), (d - F.col("free_days")) * F.col("r2"))
        .otherwise((F.col("mid_end") - F.col("free_days")) * F.col("r2") + (d - F.col("mid_end")) * F.col("r3"))
    )
    return charges.join(F.broadcast(terms), ["charge_type", "container_type"], "inner").withColumn(
        "expected_usd", F.when(d < 1, F.lit(0)).otherwise(expected).cast("decimal(12,2)")
    )


def charge_crosscheck(charges: DataFrame, tariff: DataFrame) -> DataFrame:
    """One row: charges checked and those whose amount differs from the closed formula."""
    checked = reprice_closed_form(charges, tariff)
    return checked.agg(
        F.count(F.lit(1)).cast("long").alias("rows_checked"),
        F.count_if(F.col("charge_usd") != F.col("expected_usd")).cast("long").alias("mismatches"),
    )
