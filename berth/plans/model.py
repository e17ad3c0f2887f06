"""The warehouse as one lazy plan over the source tables.

:class:`Model` derives every layer (raw lines, staged events, dimensions, the
event fact, cycles and charges) from a folder of source tables without
writing anything. It is equivalent to one full daily load of every file in a
single staging batch, and is what the reports run on when no stored warehouse
is at hand. Each layer is built once per model and shared by everything that
needs it.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleanse, cycles as cyc, dimensions as dims, facts, quality, rating
from ..schemas import FACT_STORE_COLUMNS, RAW_COLUMNS, REJECTED_COLUMNS, STAGED_COLUMNS
from ..sources import events as ev_src
from ..sources import tables as src
from ..sources.store import shared_folder
from .daily import Warehouse

# Fixed update time for dimensions built by a model: they are derived, not maintained.
MODEL_TIME = _dt.datetime(2000, 1, 1)


class Model:
    """Every warehouse layer of one full build over ``folder``, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, folder: str, until=None, tariff: DataFrame | None = None,
                 materialize: bool = True):
        self.spark, self.folder, self.until = spark, folder, until
        self._tariff_override = tariff
        self._materialize = materialize

    # --- feed and staging -------------------------------------------------
    @cached_property
    def landed(self) -> DataFrame:
        return src.read_landed_events(self.spark, self.folder)

    @cached_property
    def raw(self) -> DataFrame:
        return ev_src.eligible_lines(self.landed, until=self.until)

    @cached_property
    def classified(self) -> DataFrame:
        return cleanse.classify_events(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return cleanse.accepted_events(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return cleanse.rejected_events(self.classified)

    def snapshot(self, table: str) -> DataFrame:
        """Typed, normalised master-data snapshot."""
        if table == "tariff_tiers" and self._tariff_override is not None:
            return self._tariff_override
        return self._snapshots[table]

    @cached_property
    def _snapshots(self) -> dict:
        return {t: cleanse.type_snapshot(src.read_snapshot(self.spark, self.folder, t), t) for t in src.SNAPSHOT_COLUMNS}

    # --- dimensions --------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dims.build_calendar(self.spark, self.staged)

    @cached_property
    def container_dim(self) -> DataFrame:
        return dims.container_dimension(None, self.snapshot("containers"), self.snapshot("container_changes"))

    def dimension(self, name: str) -> DataFrame:
        build = {
            "ports": (dims.port_dimension, dims.UNKNOWN_PORT),
            "shippers": (dims.shipper_dimension, dims.UNKNOWN_CUSTOMER),
            "vessels": (dims.vessel_dimension, dims.UNKNOWN_VESSEL),
        }
        if name == "tariff_tiers":
            return dims.tariff_dimension(None, self.snapshot("tariff_tiers"), MODEL_TIME)
        fn, unknown = build[name]
        d = fn(None, self.snapshot(name), MODEL_TIME).drop("updated_at")
        return dims.with_unknown(d, unknown)

    # --- fact, cycles, charges ----------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        """The resolved event fact. Written once to the shared folder and read back, so every report,
        and the default ``as_of`` subquery, scans Parquet instead of re-running staging and lookups."""
        s = self.snapshot
        fact = facts.resolve_dimensions(
            self.staged, self.container_dim, s("ports"), s("shipments"), s("shippers"), s("voyages"), s("vessels")
        )
        if not self._materialize:
            return fact
        path = shared_folder(self.spark, "fact")
        fact.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def cycles(self) -> DataFrame:
        return cyc.event_cycles(self.fact, self.container_dim)

    def as_of(self, as_of=None):
        """``as_of`` as given, else the latest event date in the fact (a scalar subquery)."""
        return as_of if as_of is not None else cyc.default_as_of(self.fact)

    def clocks(self, as_of=None) -> DataFrame:
        return cyc.charge_clocks(self.cycles, self.as_of(as_of))

    def charges(self, as_of=None) -> DataFrame:
        return rating.rate_tiers(self.clocks(as_of), self.snapshot("tariff_tiers"))

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_cycles(self.cycles)


class StoredModel(Model):
    """The same layers as a stored warehouse holds them: nothing is read from the feed or staged again."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.source)
        self._table = warehouse.table

    @cached_property
    def raw(self) -> DataFrame:
        return self._table("raw_events").select(*RAW_COLUMNS)

    @cached_property
    def staged(self) -> DataFrame:
        return self._table("staged_events").select(*STAGED_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return self._table("rejected_events").select(*REJECTED_COLUMNS)

    def snapshot(self, table: str) -> DataFrame:
        return self._table(f"stg_{table}")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._table("calendar_days")

    @cached_property
    def container_dim(self) -> DataFrame:
        return self._table("dim_container")

    def dimension(self, name: str) -> DataFrame:
        return self._table(f"dim_{name}").drop("updated_at")

    @cached_property
    def fact(self) -> DataFrame:
        return self._table("event_fact").select(*FACT_STORE_COLUMNS)

    @cached_property
    def cycles(self) -> DataFrame:
        return self._table("event_cycles")

    def charges(self, as_of=None) -> DataFrame:
        """The published charges; priced anew from the stored cycles only for a date of one's own."""
        return self._table("dd_charges") if as_of is None else super().charges(as_of)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._table("quarantine")


def layers(spark: SparkSession, source: str | Warehouse) -> Model:
    """The layers of a stored warehouse, or those derived from a folder of source tables."""
    return StoredModel(source) if isinstance(source, Warehouse) else Model(spark, source)
