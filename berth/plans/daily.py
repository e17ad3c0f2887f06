"""The stored daily job: files to raw, staging, dimensions, fact, charges, quality gate, publish.

Each step reads committed tables, writes fresh segments and commits them
together with its progress mark (see :mod:`berth.sources.store`). Steps run in
order and the job stops at the first failure; finished steps stay committed, so
a rerun continues where the last one stopped: known files are not reloaded,
staged lines are not staged again and facts are not loaded twice.

Charges are computed and checked before they are published, so a rate change
is repriced by the very run that checks it.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleanse, cycles as cyc, dimensions as dims, facts, quality, rating
from ..schemas import CHARGE_STORE_COLUMNS, EVENT_FIELDS, FACT_STORE_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS
from ..sources import events as ev_src
from ..sources import tables as src
from ..sources.store import TableStore

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("step_no", T.IntegerType()),
    T.StructField("step_name", T.StringType()), T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_inserted", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
])

SNAPSHOT_TABLES = list(src.SNAPSHOT_COLUMNS)


class StopRequested(RuntimeError):
    """Raised on purpose after a named step, standing in for a process that died there."""


def _utcnow() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _count_obs(name: str) -> Observation:
    return Observation(name)


class Warehouse:
    """A stored warehouse under ``root`` fed from ``source``: a folder of tables, or of delivered CSV files and extracts."""

    def __init__(self, spark: SparkSession, root: str, source: str, snapshots: dict[str, DataFrame] | None = None,
                 landed: DataFrame | None = None):
        self.spark, self.root, self.source = spark, root, source
        self.store = TableStore(spark, root)
        self._snapshot_override = dict(snapshots or {})
        self._landed = landed
        self.run_id = int(self.store.mark("run_counter", 0)) + 1
        self._step_no = 0

    # --- plumbing --------------------------------------------------------------
    def _log(self, rows: list[tuple]):
        names = RUN_LOG_SCHEMA.fieldNames()
        self.store.commit(logs={"run_log": [dict(zip(names, r)) for r in rows]})

    def _step(self, name: str, fn, stop_after: str | None = None):
        """Run one step, log it (success or failure with the error) and stop the job on failure."""
        self._step_no += 1
        start = _utcnow()
        try:
            counters = fn() or {}
            if stop_after == name:
                raise StopRequested(f"stopped after {name}")
        except Exception as exc:
            msg = f"{type(exc).__name__}: {exc}"
            self._log([(self.run_id, self._step_no, name, start, _utcnow(), None, None, None, "failed", msg)])
            raise
        self._log([(self.run_id, self._step_no, name, start, _utcnow(), counters.get("read"), counters.get("inserted"),
                    counters.get("rejected"), "success", None)])
        return counters

    def table(self, name: str) -> DataFrame | None:
        if name == "run_log":
            return self.run_log()
        return self.store.read(name)

    def run_log(self) -> DataFrame:
        """The run log: one row per step and run, kept in the ledger."""
        rows = []
        for r in self.store.log_rows("run_log"):
            rows.append(tuple(
                _dt.datetime.fromisoformat(r[f.name]) if isinstance(f.dataType, T.TimestampType) and r[f.name] else r[f.name]
                for f in RUN_LOG_SCHEMA.fields
            ))
        return self.spark.createDataFrame(rows, RUN_LOG_SCHEMA)

    def _staged_snapshot(self, table: str) -> DataFrame:
        return self.store.read(f"stg_{table}")

    def landed(self) -> DataFrame:
        """The landed lines: those given, else the source's event table, else its folder of delivered CSV files."""
        if self._landed is not None:
            return self._landed
        if self._reads_csv():
            return ev_src.read_event_csv(self.spark, self.source)
        return src.read_landed_events(self.spark, self.source)

    def _reads_csv(self) -> bool:
        return self._landed is None and not src.exists(self.spark, f"{self.source.rstrip('/')}/{src.EVENT_TABLE}.parquet")

    # --- steps -------------------------------------------------------------------
    def load_event_files(self, until=None, from_date=None) -> dict:
        """A run of its own that only loads files; see `_load_event_files`."""
        self._begin()
        return self._step("load_event_files", lambda: self._load_event_files(until, from_date))

    def _load_event_files(self, until=None, from_date=None) -> dict:
        """New lines of properly named files (earliest delivery per path) into raw, with their manifest rows, in one commit."""
        # Lines read from files are there once; only a table of landed lines can hold copies.
        copies = False if self._reads_csv() else None
        known = self.store.read("file_manifest")
        new, continued = ev_src.lines_to_load(self.landed(), known, self.store.read("raw_events"), until, from_date, copies)
        stamp = F.lit(self.run_id).cast("long").alias("batch_id")
        obs = _count_obs("raw")
        seg = self.store.write_segment("raw_events", new.select("*", stamp).observe(obs, F.count(F.lit(1)).alias("n")), self.run_id)
        manifest = ev_src.manifest_rows(self.spark.read.parquet(seg["path"])).select("*", stamp)
        if self._reads_csv():
            listed = ev_src.list_event_files(self.spark, self.source).withColumn("line_no", F.lit(0))
            listed = listed.select(*(F.lit(None).cast("string").alias(c) for c in EVENT_FIELDS), *listed.columns)
            empty = ev_src.eligible_lines(listed, until=until, from_date=from_date, copies=False).join(manifest, "source_file", "left_anti")
            if known is not None:
                empty = empty.join(known, "source_file", "left_anti")
            manifest = manifest.unionByName(empty.select("source_file", "file_date", "received_at", F.lit(0).cast("long").alias("row_count"), stamp))
        if continued:
            manifest = ev_src.merged_manifest(known.unionByName(manifest))
        mseg = self.store.write_segment("file_manifest", manifest, self.run_id)
        self.store.commit({
            "raw_events": {"mode": "append", "segments": [seg]},
            "file_manifest": {"mode": "replace" if continued else "append", "segments": [mseg]},
        }, {"raw_mark_candidate": self.run_id})
        n = obs.get["n"]
        return {"read": n, "inserted": n, "rejected": 0}

    def stage_snapshot(self, table: str) -> dict:
        raw = self._snapshot_override.get(table)
        if raw is None:
            raw = src.read_snapshot(self.spark, self.source, table)
        obs = _count_obs(table)
        typed = cleanse.type_snapshot(raw, table).observe(obs, F.count(F.lit(1)).alias("n"))
        self.store.replace(f"stg_{table}", typed, self.run_id)
        n = obs.get["n"]
        return {"read": n, "inserted": n, "rejected": 0}

    def stage_events(self) -> dict:
        """Raw lines past the staging mark, as one batch; accepted and rejected rows commit with the new mark."""
        mark = int(self.store.mark("stg_mark", 0))
        raw_segs = [s for s in self.store.segments("raw_events") if s["batch_id"] > mark and not s.get("staged")]
        if not raw_segs:
            return {"read": 0, "inserted": 0, "rejected": 0}
        new_mark = max(s["batch_id"] for s in raw_segs)
        raw = self.spark.read.parquet(*(s["path"] for s in raw_segs)).select(*RAW_COLUMNS)
        staged_before = self.store.read("staged_events")
        loaded = staged_before.select("event_id") if staged_before is not None else None
        segments, accepted, refused = self._write_staged(raw, loaded)
        self.store.commit({table: {"mode": "append", "segments": [seg]} for table, seg in segments.items()}, {"stg_mark": new_mark})
        return {"read": accepted + refused, "inserted": accepted, "rejected": refused}

    def _write_staged(self, raw: DataFrame, loaded: DataFrame | None) -> tuple[dict, int, int]:
        """Stage raw lines as one batch into uncommitted segments; also returns how many were accepted and refused."""
        classified = cleanse.classify_events(raw, loaded)
        stamp = F.lit(self.run_id).cast("long")
        o1, o2 = _count_obs("acc"), _count_obs("rej")
        acc = cleanse.accepted_events(classified).withColumn("batch_id", stamp).withColumn("stg_loaded_at", F.current_timestamp())
        rej = cleanse.rejected_events(classified).withColumn("batch_id", stamp).withColumn("rejected_at", F.current_timestamp())
        s1 = self.store.write_segment("staged_events", acc.observe(o1, F.count(F.lit(1)).alias("n")), self.run_id)
        s2 = self.store.write_segment("rejected_events", rej.observe(o2, F.count(F.lit(1)).alias("n")), self.run_id)
        return {"staged_events": s1, "rejected_events": s2}, o1.get["n"], o2.get["n"]

    def load_dimensions(self, now) -> dict:
        """Calendar, type 1 dimensions and the container history, each replaced with its upserted version."""
        st = self._staged_snapshot
        staged = self.store.read("staged_events")
        cal = dims.build_calendar(self.spark, staged)
        self.store.replace("calendar_days", dims.add_missing_days(self.store.read("calendar_days"), cal).coalesce(1), self.run_id)
        for table, fn, unknown, sk in [
            ("ports", dims.port_dimension, dims.UNKNOWN_PORT, "port_sk"),
            ("shippers", dims.shipper_dimension, dims.UNKNOWN_CUSTOMER, "customer_sk"),
            ("vessels", dims.vessel_dimension, dims.UNKNOWN_VESSEL, "vessel_sk"),
        ]:
            prev = self.store.read(f"dim_{table}")
            prev = dims.without_unknown(prev, sk) if prev is not None else None
            d = fn(prev, st(table), now)
            unknown_row = dict(unknown, updated_at=None)
            self.store.replace(f"dim_{table}", dims.with_unknown(d, unknown_row), self.run_id)
        self.store.replace("dim_tariff_tiers",
                           dims.tariff_dimension(self.store.read("dim_tariff_tiers"), st("tariff_tiers"), now).coalesce(1),
                           self.run_id)
        prev_c = self.store.read("dim_container")
        changes = st("container_changes")
        cdim = dims.container_dimension(prev_c, st("containers"), changes)
        self.store.replace("dim_container", cdim, self.run_id)
        return {"read": changes.count(), "inserted": None, "rejected": None}

    def shared_surrogate_keys(self) -> DataFrame:
        """Stored dimension members that share a surrogate key; there should be none."""
        tables = {"container": "dim_container", "port": "dim_ports", "customer": "dim_shippers", "vessel": "dim_vessels"}
        return dims.shared_surrogate_keys({name: self.store.read(table) for name, table in tables.items()})

    def _resolved(self, staged: DataFrame) -> DataFrame:
        """Fact rows of staged events by the dimensions as they are stored now; refused while members share a surrogate key."""
        mixed_up = self.shared_surrogate_keys().first()
        if mixed_up is not None:
            raise dims.SurrogateKeyCollision(f"{mixed_up.dimension} {mixed_up.member} shares its surrogate key with another member")
        st = self._staged_snapshot
        return facts.resolve_dimensions(
            staged.select(*STAGED_COLUMNS), self.store.read("dim_container"), st("ports"), st("shipments"), st("shippers"),
            st("voyages"), st("vessels"),
        )

    def load_event_fact(self) -> dict:
        """Staged batches past the fact mark, resolved and upserted; appended when no id is already known."""
        mark = int(self.store.mark("fact_mark", 0))
        segs = [s for s in self.store.segments("staged_events") if s["batch_id"] > mark and not s.get("in_fact")]
        if not segs:
            return {"read": 0, "inserted": 0, "rejected": 0}
        new_mark = max(s["batch_id"] for s in segs)
        staged = self.spark.read.parquet(*(s["path"] for s in segs))
        obs = _count_obs("fact")
        change, rewritten = facts.upsert_fact_segments(self.store, self._resolved(staged), self.run_id, obs, staged)
        self.store.commit({"event_fact": change}, {"fact_mark": new_mark})
        # "inserted" counts the rows of the new segment: the batch, plus kept rows of rewritten segments.
        return {"read": obs.get["n"] if rewritten == 0 else None, "inserted": obs.get["n"], "rejected": 0}

    def default_as_of(self):
        f = self.store.read("event_fact")
        return f.agg(F.max(F.to_date("event_ts"))).first()[0] if f is not None else None

    def calculate_charges(self, as_of) -> tuple[dict, dict]:
        """Cycles, charges and quarantine written as uncommitted segments, to be checked before publishing."""
        fact = self.store.read("event_fact")
        cdim = self.store.read("dim_container")
        cycles = cyc.event_cycles(fact, cdim)
        seg_cycles = self.store.write_segment("event_cycles", cycles, self.run_id)
        cycles = self.spark.read.parquet(seg_cycles["path"])
        charges = rating.rate_tiers(cyc.charge_clocks(cycles, as_of), self.store.read("dim_tariff_tiers"))
        obs = _count_obs("charges")
        seg_charges = self.store.write_segment(
            "dd_charges", charges.select(*CHARGE_STORE_COLUMNS).observe(obs, F.count(F.lit(1)).alias("n")), self.run_id)
        seg_q = self.store.write_segment("quarantine", quality.quarantine_cycles(cycles), self.run_id)
        summary = cycles.agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("exclude_reason").isNotNull()).alias("x")).first()
        pending = {"event_cycles": seg_cycles, "dd_charges": seg_charges, "quarantine": seg_q}
        return pending, {"read": summary["c"], "inserted": obs.get["n"], "rejected": summary["x"]}

    def run_quality_checks(self, as_of, pending: dict, now, fail_on_error: bool = True) -> dict:
        """Fourteen checks over the warehouse and the pending charges; results and quarantine are stored first."""
        r = self.store.read
        cycles = self.spark.read.parquet(pending["event_cycles"]["path"])
        charges = self.spark.read.parquet(pending["dd_charges"]["path"])
        tariff = r("dim_tariff_tiers")
        staged = r("staged_events")
        last = staged.agg(F.max("stg_loaded_at").alias("ts")) if staged is not None else None
        results = quality.run_checks(
            r("raw_events"), staged, r("rejected_events"), r("event_fact"), cycles, charges,
            rating.charge_crosscheck(charges, tariff), as_of, now, last,
        ).withColumn("dq_run_id", F.lit(self.run_id).cast("long")).withColumn("run_ts", F.lit(now).cast("timestamp"))
        seg = self.store.write_segment("check_results", results.coalesce(1), self.run_id)
        self.store.commit({
            "check_results": {"mode": "append", "segments": [seg]},
            "quarantine": {"mode": "replace", "segments": [pending["quarantine"]]},
        })
        stored = self.spark.read.parquet(seg["path"])
        summary = quality.quality_gate(stored, fail_on_error=False)
        if fail_on_error and summary["error_fails"]:
            raise quality.QualityGateError(f"{summary['error_fails']} error-level data quality check(s) failed")
        return {"read": summary["checks"], "inserted": summary["checks"] - summary["failed"], "rejected": summary["failed"]}

    def publish(self, pending: dict) -> dict:
        self.store.commit({
            "dd_charges": {"mode": "replace", "segments": [pending["dd_charges"]]},
            "event_cycles": {"mode": "replace", "segments": [pending["event_cycles"]]},
        })
        return {}

    # --- jobs --------------------------------------------------------------------
    def _begin(self):
        """Reserve a new run id. Every public job does, so its batches lie past all earlier marks."""
        self.run_id = int(self.store.mark("run_counter", 0)) + 1
        self._step_no = 0
        self.store.commit(marks={"run_counter": self.run_id})

    def run_transform(self, as_of=None, now=None, stop_after: str | None = None, fail_on_error: bool = True):
        """Staging through publishing over already-loaded raw lines."""
        self._begin()
        return self._transform(as_of, now, stop_after, fail_on_error)

    def _transform(self, as_of, now, stop_after, fail_on_error):
        now = now or _utcnow()
        for t in SNAPSHOT_TABLES:
            self._step(f"stage_{t}", lambda t=t: self.stage_snapshot(t), stop_after)
        self._step("stage_events", self.stage_events, stop_after)
        self._step("load_dimensions", lambda: self.load_dimensions(now), stop_after)
        self._step("load_event_fact", self.load_event_fact, stop_after)
        return self.reprice(as_of, now, stop_after, fail_on_error)

    def reprice(self, as_of=None, now=None, stop_after: str | None = None, fail_on_error: bool = True):
        """Charges at ``as_of`` (default: latest event date in the fact), checked, then published whole."""
        now = now or _utcnow()
        as_of = as_of if as_of is not None else self.default_as_of()
        holder = {}

        def charges_step():
            holder["pending"], counters = self.calculate_charges(as_of)
            return counters

        self._step("calculate_charges", charges_step, stop_after)
        self._step("run_quality_checks", lambda: self.run_quality_checks(as_of, holder["pending"], now, fail_on_error),
                   stop_after)
        self._step("publish", lambda: self.publish(holder["pending"]), stop_after)
        return self.store.read("dd_charges")

    def reprice_at(self, as_of=None) -> DataFrame:
        """Charges at ``as_of`` over the stored fact, replacing the charge table whole without a gate.

        This is the ad-hoc repricing job: nothing is reloaded and no checks run,
        so an early ``as_of`` keeps its clocks with days below 1. The step log
        records cycles read, charges written and cycles excluded.
        """
        self._begin()
        as_of = as_of if as_of is not None else self.default_as_of()
        holder = {}

        def charges_step():
            holder["pending"], counters = self.calculate_charges(as_of)
            self.publish(holder["pending"])
            return counters

        self._step("calculate_charges", charges_step)
        return self.store.read("dd_charges")

    def rebuild_fact(self, as_of=None, now=None) -> DataFrame:
        """Resolve all staged events anew, replace the fact whole and reprice; returns the facts whose version was outdated.

        A loaded fact keeps the container version it was given, also when a change of that container arrives later. This
        job points every fact to the version now valid. Run again without new changes, it changes nothing and returns no row.
        """
        self._begin()
        before = self.store.read("event_fact")

        def rebuild() -> dict:
            staged = self.store.segments("staged_events")
            seg, rows = self._write_fact(staged)
            self.store.commit({"event_fact": {"mode": "replace", "segments": [seg]}}, {"fact_mark": max(s["batch_id"] for s in staged)})
            return {"read": rows, "inserted": rows, "rejected": 0}

        self._step("rebuild_event_fact", rebuild)
        self.reprice(as_of, now)
        return facts.outdated_versions(before, self.store.read("event_fact"), self.store.read("dim_container"))

    def _write_fact(self, staged: list[dict]) -> tuple[dict, int]:
        """The whole fact of some staged segments in a new, uncommitted segment, and its number of rows."""
        obs = _count_obs("rebuilt")
        stamp = F.lit(self.run_id).cast("long").alias("batch_id")
        fact = self._resolved(self.spark.read.parquet(*(s["path"] for s in staged))).select(*FACT_STORE_COLUMNS, stamp)
        return self.store.write_segment("event_fact", fact.observe(obs, F.count(F.lit(1)).alias("n")), self.run_id), obs.get["n"]

    def apply_redeliveries(self, as_of=None, now=None) -> DataFrame:
        """Replace files that were delivered again by their latest delivery, rebuild from them, and return the events this changes.

        A daily load keeps a path's first delivery. This job takes the latest one, whole: lines that it no longer holds are
        withdrawn. Everything is then staged as one batch, as a first load of the corrected files would. Raw lines, staging
        and fact change in one commit; only stored batches with lines of such files are written anew in the raw layer. Run
        again without new deliveries, it changes nothing and returns no row. A delivery without lines replaces nothing.
        """
        self._begin()
        before = self.store.read("event_fact")
        replaced = []

        def apply() -> dict:
            manifest, obs = self.store.read("file_manifest"), _count_obs("again")
            stamp = F.lit(self.run_id).cast("long").alias("batch_id")
            again = ev_src.redelivered_lines(self.landed(), manifest).select("*", stamp)
            new = self.store.write_segment("raw_events", again.observe(obs, F.count(F.lit(1)).alias("n")), self.run_id)
            if not obs.get["n"]:
                return {"read": 0, "inserted": 0, "rejected": 0}
            files = ev_src.manifest_rows(self.spark.read.parquet(new["path"])).select("*", stamp)
            touched = self.store.segments_holding("raw_events", files, "source_file")
            rest = self.spark.read.parquet(*(s["path"] for s in touched)).join(files, "source_file", "left_anti")
            paths = {s["path"] for s in touched}
            raw = [s for s in self.store.segments("raw_events") if s["path"] not in paths]
            raw += [self.store.write_segment("raw_events", rest, self.run_id), new]
            lines = self.spark.read.parquet(*(s["path"] for s in raw)).select(*RAW_COLUMNS)
            segments, accepted, refused = self._write_staged(lines, None)
            segments["event_fact"], _ = self._write_fact([segments["staged_events"]])
            in_force = manifest.join(files, "source_file", "left_anti").unionByName(files)
            segments["file_manifest"] = self.store.write_segment("file_manifest", in_force, self.run_id)
            staged = self.spark.read.parquet(segments["staged_events"]["path"])
            segments["calendar_days"] = self.store.write_segment("calendar_days", dims.build_calendar(self.spark, staged).coalesce(1), self.run_id)
            changes = {table: {"mode": "replace", "segments": [seg]} for table, seg in segments.items()}
            marks = dict.fromkeys(("raw_mark_candidate", "stg_mark", "fact_mark"), self.run_id)
            self.store.commit(changes | {"raw_events": {"mode": "replace", "segments": raw}}, marks)
            replaced.append(new)
            return {"read": accepted + refused, "inserted": accepted, "rejected": refused}

        self._step("apply_redeliveries", apply)
        if not replaced:
            return facts.event_changes(before.limit(0), before.limit(0))
        self.reprice(as_of, now)
        return facts.event_changes(before, self.store.read("event_fact"))

    def daily_load(self, until=None, as_of=None, now=None, stop_after: str | None = None, fail_on_error: bool = True):
        """The whole daily job; returns the published charges."""
        self._begin()
        self._step("load_event_files", lambda: self._load_event_files(until), stop_after)
        return self._transform(as_of, now, stop_after, fail_on_error)


def daily_load(spark: SparkSession, source: str, root: str, until=None, as_of=None, **kw) -> DataFrame:
    return Warehouse(spark, root, source).daily_load(until=until, as_of=as_of, **kw)
