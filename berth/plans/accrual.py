"""Charges spread over time: what each day earned, and what changed between two published charge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.rating import tier_arrays


def daily_accrual(charges: DataFrame, tariff: DataFrame) -> DataFrame:
    """Clocks and dollars per covered day, port and charge type.

    A charge covers ``charge_days`` days from ``start_date`` on; its k-th day earns the rates of the tiers that hold k,
    or nothing where no tier does. Equal clocks are counted before they are spread over their days, so the number of
    rows that are spread depends on ports, tariffs and dates and not on the number of charges.
    """
    alike = ["start_date", "port_code", "charge_type", "container_type", "charge_days"]
    clocks = charges.filter(F.col("charge_days") >= 1).groupBy(*alike).agg(F.count(F.lit(1)).alias("_n"))
    days = clocks.select(*alike, "_n", F.explode(F.sequence(F.lit(1), F.col("charge_days"))).alias("_day"))
    rated = days.join(F.broadcast(tier_arrays(tariff)), ["charge_type", "container_type"], "left")
    holds = F.filter("tiers", lambda t: (t["from_day"] <= F.col("_day")) & (F.coalesce(t["to_day"], F.col("_day")) >= F.col("_day")))
    zero = F.lit(0).cast("decimal(18,2)")
    rate = F.coalesce(F.aggregate(holds, zero, lambda acc, t: (acc + t["rate_usd"]).cast("decimal(18,2)")), zero)
    earned = rated.select("charge_type", "port_code", "_n", rate.alias("_rate"), F.date_add("start_date", F.col("_day") - 1).alias("accrual_date"))
    return earned.groupBy("accrual_date", "port_code", "charge_type").agg(
        F.sum("_n").cast("long").alias("clocks"),
        F.coalesce(F.sum(F.when(F.col("_rate") > 0, F.col("_n"))), F.lit(0)).cast("long").alias("billable_clocks"),
        F.sum(F.col("_rate") * F.col("_n")).cast("decimal(18,2)").alias("accrued_usd"),
    )


def charge_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clocks whose amount or state differs between two charge tables, with the amount to correct.

    Clocks are matched on container, booking (null matches null) and charge type; cycle numbers may shift when late
    events arrive. The adjustments sum to the difference between the totals of the two tables.
    """
    keys = ["container_no", "booking_ref", "charge_type"]

    def side(charges: DataFrame, name: str) -> DataFrame:
        return charges.select(*(F.col(k).alias(f"{k}_{name}") for k in keys), F.col("charge_usd").alias(f"usd_{name}"), F.col("is_open").alias(f"open_{name}"))

    b, a = side(before, "before"), side(after, "after")
    same = [b[f"{k}_before"].eqNullSafe(a[f"{k}_after"]) for k in keys]
    both = b.join(a, same[0] & same[1] & same[2], "full_outer")
    added, withdrawn = F.col("open_before").isNull(), F.col("open_after").isNull()
    change = (
        F.when(added, "added").when(withdrawn, "withdrawn")
        .when(F.col("open_before") & ~F.col("open_after"), "closed").otherwise("repriced")
    )
    differs = added | withdrawn | (F.col("usd_before") != F.col("usd_after")) | (F.col("open_before") != F.col("open_after"))
    usd = {n: F.coalesce(f"usd_{n}", F.lit(0)).cast("decimal(12,2)") for n in ("before", "after")}
    return both.filter(differs).select(
        *(F.when(added, F.col(f"{k}_after")).otherwise(F.col(f"{k}_before")).alias(k) for k in keys), change.alias("change"),
        usd["before"].alias("usd_before"), usd["after"].alias("usd_after"), (usd["after"] - usd["before"]).cast("decimal(12,2)").alias("adjustment_usd"),
    )
