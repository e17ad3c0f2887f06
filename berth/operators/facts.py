"""The event fact: staged events resolved to the container version, port, customer and vessel in force.

Nothing is dropped: a miss resolves to ``UNKNOWN`` (and a null version date for
containers). Versions switch at midnight, so an event on a change date belongs
to the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import date_key
from ..schemas import FACT_COLUMNS, FACT_STORE_COLUMNS, UNKNOWN


# A lookup table of up to so many rows goes to every task (about 150 bytes a row), which spares a shuffle of all events.
MOST_BROADCAST_ROWS = 3_000_000


def _lookup_table(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str = "container_no", ts: str = "event_ts") -> DataFrame:
    """Attach ``version_from`` of the version with ``valid_from <= date(ts) < valid_to`` (open end when null).

    Planned as an equi-join on the key with a residual range predicate; a
    container has only a handful of versions, so the fan-out before the
    residual filter is small.
    """
    v = versions.filter(F.col("container_sk") != -1).select(
        F.col(key).alias("_v_key"), F.col("valid_from").alias("version_from"), F.col("valid_to").alias("_v_to"),
        F.col("container_type").alias("_v_type"),
    )
    d = F.to_date(F.col(ts))
    cond = (
        (F.col(key) == F.col("_v_key"))
        & (F.col("version_from") <= d)
        & (F.col("_v_to").isNull() | (d < F.col("_v_to")))
    )
    return facts.join(v, cond, "left").drop("_v_key", "_v_to").withColumnRenamed("_v_type", "container_type")


def _lookup(ev: DataFrame, key: str, table: DataFrame, table_key: str, value: str) -> DataFrame:
    """Left join ``table``'s ``value`` on ``key``, with rows lacking a key spread instead of piled up.

    Events without a booking or voyage can be a large share of the feed, and a
    shuffle join would send every null key to one task. Such rows join on
    their own event id instead, flagged so that they can never match.
    """
    missing = F.col(key).isNull()
    left = ev.withColumn("_jk", F.coalesce(F.col(key), F.col("event_id"))).withColumn("_jn", missing)
    right = table.select(F.col(table_key).alias("_jk"), F.lit(False).alias("_jn"), value)
    return left.join(right, ["_jk", "_jn"], "left").drop("_jk", "_jn")


def resolve_dimensions(staged: DataFrame, container_dim: DataFrame, ports: DataFrame, shipments: DataFrame,
                       shippers: DataFrame, voyages: DataFrame, vessels: DataFrame) -> DataFrame:
    """Fact rows for staged events: container version, port, customer via booking, vessel via voyage, date key."""
    ev = point_in_time_join(staged, _lookup_table(container_dim))
    ev = ev.withColumn("container_no", F.when(F.col("version_from").isNotNull(), F.col("container_no")).otherwise(F.lit(UNKNOWN)))

    port_codes = ports.select(F.col("port_code").alias("_p"), F.lit(True).alias("_port_ok"))
    ev = ev.join(port_codes, F.col("port_code") == F.col("_p"), "left").drop("_p")

    customer = (
        shipments.select("booking_ref", F.col("customer_id").alias("_cid"))
        .join(shippers.select(F.col("customer_id").alias("_cid")), "_cid", "inner")
    )
    ev = _lookup(ev, "booking_ref", customer, "booking_ref", "_cid")

    vessel = (
        voyages.select("voyage_no", F.col("vessel_id").alias("_vid"))
        .join(vessels.select(F.col("vessel_id").alias("_vid")), "_vid", "inner")
    )
    ev = _lookup(ev, "voyage_no", _lookup_table(vessel), "voyage_no", "_vid")

    return ev.select(
        "event_id",
        "container_no",
        "version_from",
        F.when(F.col("_port_ok"), F.col("port_code")).otherwise(F.lit(UNKNOWN)).alias("port_code"),
        F.coalesce(F.col("_cid"), F.lit(UNKNOWN)).alias("customer_id"),
        F.coalesce(F.col("_vid"), F.lit(UNKNOWN)).alias("vessel_id"),
        date_key("event_ts").alias("date_key"),
        "event_type", "event_ts", "booking_ref", "voyage_no",
        "container_type",
    )


# Fields whose change rewrites an existing fact row; customer or vessel alone do not.
COMPARED = ["event_ts", "event_type", "container_no", "version_from", "port_code"]


def classify_upsert(target_ids: DataFrame, source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Label source rows ``insert``, ``update`` or ``same`` against the target fact.

    Only the compared fields of the target are read when ``target`` is given;
    with ``target_ids`` alone every match counts as ``same`` (an id-only check).
    """
    if target is None:
        t = target_ids.select("event_id", F.lit(True).alias("_known"))
        return source.join(t, "event_id", "left").withColumn(
            "_action", F.when(F.col("_known"), F.lit("same")).otherwise(F.lit("insert"))
        ).drop("_known")
    t = target.select("event_id", *[F.col(c).alias(f"_t_{c}") for c in COMPARED], F.lit(True).alias("_known"))
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    j = source.join(t, "event_id", "left")
    action = F.when(F.col("_known").isNull(), F.lit("insert")).when(differs, F.lit("update")).otherwise(F.lit("same"))
    return j.withColumn("_action", action).drop("_known", *[f"_t_{c}" for c in COMPARED])


def upsert_facts(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Whole fact after an upsert by ``event_id``: new ids inserted, changed rows replaced, the rest kept."""
    stored = "container_type" in source.columns and (target is None or "container_type" in target.columns)
    cols = FACT_STORE_COLUMNS if stored else FACT_COLUMNS
    src = source.select(*cols)
    if target is None:
        return src
    labelled = classify_upsert(None, src, target)
    writes = labelled.filter(F.col("_action") != "same").drop("_action")
    kept = target.select(*cols).join(writes.select("event_id"), "event_id", "left_anti")
    return kept.unionByName(writes)


def upsert_fact_segments(store, resolved: DataFrame, batch_id: int, observation=None, staged: DataFrame | None = None) -> tuple[dict, int]:
    """Write an upsert of ``resolved`` into the stored fact, rewriting only segments that hold a matched id.

    Returns the ledger change for ``event_fact`` (to commit with the caller's
    marks) and the number of stored segments rewritten. Without a match the
    batch is appended as a new segment; otherwise the touched segments are
    merged with the batch into one new segment and every other segment is kept
    as it is, so a correction costs the size of the batches it touches, not of
    the whole fact. Kept rows keep their ``batch_id``; written rows get
    ``batch_id``. ``staged``, the events that were resolved, spares resolving them
    twice: matches are then looked up by its ids.
    """
    stamp = F.lit(batch_id).cast("long")
    src = resolved.select(*FACT_STORE_COLUMNS)
    touched = store.segments_holding("event_fact", src if staged is None else staged, "event_id") if store.exists("event_fact") else []
    if not touched:
        out = src.withColumn("batch_id", stamp)
        seg = store.write_segment("event_fact", out.observe(observation, F.count(F.lit(1)).alias("n"))
                                  if observation is not None else out, batch_id)
        return {"mode": "append", "segments": [seg]}, 0
    old = store.spark.read.parquet(*[sg["path"] for sg in touched])
    labelled = classify_upsert(None, src, old.select(*FACT_STORE_COLUMNS))
    writes = labelled.filter(F.col("_action") != "same").drop("_action").withColumn("batch_id", stamp)
    kept = old.select(*FACT_STORE_COLUMNS, "batch_id").join(writes.select("event_id"), "event_id", "left_anti")
    merged = kept.unionByName(writes)
    if observation is not None:
        merged = merged.observe(observation, F.count(F.lit(1)).alias("n"))
    seg = store.write_segment("event_fact", merged, batch_id)
    names = {sg["path"] for sg in touched}
    keep = [sg for sg in store.segments("event_fact") if sg["path"] not in names]
    return {"mode": "replace", "segments": keep + [seg]}, len(touched)


def outdated_versions(before: DataFrame, after: DataFrame, container_dim: DataFrame) -> DataFrame:
    """Facts that pointed to another container version before than after, with what both versions state of the container."""
    versions = container_dim.select("container_no", "valid_from", "owner_type", "container_type")
    old = before.select("event_id", F.col("version_from").alias("stale_from"))
    moved = after.join(old, "event_id").filter(F.col("stale_from") != F.col("version_from")).drop("container_type")
    stale = versions.select("container_no", F.col("valid_from").alias("stale_from"), F.col("owner_type").alias("stale_owner_type"), F.col("container_type").alias("stale_container_type"))
    valid = versions.withColumnRenamed("valid_from", "version_from")
    return moved.join(stale, ["container_no", "stale_from"]).join(valid, ["container_no", "version_from"]).select(
        "event_id", "container_no", "event_ts", "stale_from", "version_from", "stale_owner_type", "owner_type",
        "stale_container_type", "container_type",
    )


def event_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events whose fact row differs between two builds: added, withdrawn or corrected, with type and time in each."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("event_id", F.struct(*FACT_COLUMNS).alias(name))

    both = side(before, "_b").join(side(after, "_a"), "event_id", "full_outer").filter(~F.col("_b").eqNullSafe(F.col("_a")))
    change = F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "withdrawn").otherwise("corrected")
    values = (F.col(f"_{name[0]}.{column}").alias(f"{column}_{name}") for column in ("event_type", "event_ts") for name in ("before", "after"))
    return both.select("event_id", change.alias("change"), *values)
