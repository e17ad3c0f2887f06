"""Report measures as aggregate columns, evaluated at any grain with ``groupBy(...).agg(...)``.

Each measure carries its own filter inside its aggregate (``sum(when(...))``),
so a measure's charge-type condition applies within whatever group it is
evaluated in: a DETENTION group has zero demurrage. Sums over no rows are 0.00
and counts over no rows are 0; ratios over no rows are null.

The measures read exposure-mart columns: ``charge_type``, ``charge_usd``,
``charge_days``, ``is_open`` (1/0) and ``over_free_time`` (1/0).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEMURRAGE, DETENTION

MONEY = "decimal(18,2)"


def _usd(cond=None) -> Column:
    v = F.col("charge_usd") if cond is None else F.when(cond, F.col("charge_usd"))
    return F.coalesce(F.sum(v), F.lit(0)).cast(MONEY)


def _closed_detention() -> Column:
    return (F.col("charge_type") == DETENTION) & (F.col("is_open") == 0)


def total_usd() -> Column:
    return _usd().alias("total_usd")


def demurrage_usd() -> Column:
    return _usd(F.col("charge_type") == DEMURRAGE).alias("demurrage_usd")


def detention_usd() -> Column:
    return _usd(F.col("charge_type") == DETENTION).alias("detention_usd")


def open_exposure_usd() -> Column:
    return _usd(F.col("is_open") == 1).alias("open_exposure_usd")


def charge_cycles() -> Column:
    """Charge rows, so up to two per cycle."""
    return F.count(F.lit(1)).cast("long").alias("charge_cycles")


def cycles_over_free_time() -> Column:
    return F.count_if(F.col("over_free_time") == 1).cast("long").alias("cycles_over_free_time")


def share_over_free_time() -> Column:
    return F.try_divide(F.count_if(F.col("over_free_time") == 1).cast("double"), F.count(F.lit(1)).cast("double")).alias(
        "share_over_free_time"
    )


def avg_closed_detention_days() -> Column:
    return F.avg(F.when(_closed_detention(), F.col("charge_days"))).cast("double").alias("avg_closed_detention_days")


def closed_detention_cycles() -> Column:
    return F.count_if(_closed_detention()).cast("long").alias("closed_detention_cycles")


# Measures evaluated by ``measure_table`` when none are named.
ALL_MEASURES = [
    total_usd, demurrage_usd, detention_usd, open_exposure_usd, charge_cycles, cycles_over_free_time,
    share_over_free_time, avg_closed_detention_days, closed_detention_cycles,
]
