"""Staging: normalise, type and deduplicate event lines; type master-data snapshots.

Event lines are rejected row by row with the first reason that applies:

1. ``missing key``      event id or container number null or blank
2. ``invalid timestamp`` not exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time
3. ``invalid event type`` not LOAD, DISC, GTOT or GTIN (null included)
4. ``duplicate in batch`` an earlier line of the same batch has the same normalised id, valid or not
5. ``duplicate of loaded event`` the id was accepted by an earlier batch

Accepted rows keep normalised values; rejects keep the values exactly as delivered.

Bad master data is different: a missing required value or a failed cast fails
the whole snapshot, so nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean, code
from ..functions.timecalc import parse_strict_date, parse_strict_ts
from ..schemas import (
    DUPLICATE_IN_BATCH, DUPLICATE_OF_LOADED, EVENT_FIELDS, EVENT_TYPES, INVALID_EVENT_TYPE, INVALID_TIMESTAMP,
    MISSING_KEY, REJECTED_COLUMNS, STAGED_COLUMNS,
)
from ..sources.store import shared_folder

# Arrival order of lines within a batch.
ARRIVAL_ORDER = ["file_date", "source_file", "line_no"]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Add normalised columns ``n_<field>`` next to the delivered text; ``n_event_ts`` is a zoneless timestamp."""
    cols = {f"n_{c}": code(c) for c in EVENT_FIELDS if c != "event_ts"}
    cols["n_event_ts"] = parse_strict_ts(F.trim(F.col("event_ts")))
    return raw.withColumns(cols)


def _row_reason() -> Column:
    """Reasons decided by the line alone, in priority order; null when the line is well formed."""
    return (
        F.when(F.col("n_event_id").isNull() | F.col("n_container_no").isNull(), F.lit(MISSING_KEY))
        .when(F.col("n_event_ts").isNull(), F.lit(INVALID_TIMESTAMP))
        .when(~F.coalesce(F.col("n_event_type").isin(EVENT_TYPES), F.lit(False)), F.lit(INVALID_EVENT_TYPE))
    )


def with_arrival_order(raw: DataFrame) -> DataFrame:
    """Add ``_file_no`` (files numbered by file date, then path) and ``_ord``, a numeric arrival order.

    Files are numbered over the distinct files of the run (one row per
    delivered file, broadcast back), so ordering lines needs only a long:
    ``_file_no * 2^32 + line_no``. Long keys keep every staging aggregate a
    hash aggregate.
    """
    files = raw.select("file_date", "source_file").distinct()
    numbered = _stored(files.withColumn("_file_no", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER[:2])).cast("long")), "files")
    out = raw.join(F.broadcast(numbered), ["file_date", "source_file"], "inner")
    return out.withColumn("_ord", F.col("_file_no") * F.lit(1 << 32) + F.col("line_no").cast("long"))


# Up to so many repeated ids go to every task (about 150 bytes each); beyond that, lines are shuffled to them.
MOST_BROADCAST_IDS = 3_000_000


def _stored(table: DataFrame, name: str) -> DataFrame:
    """A small table written to the shared folder and read back, so that its lines are looked through once."""
    path = shared_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _repeated_ids(keyed: DataFrame, loaded_ids: DataFrame | None) -> DataFrame:
    """Ids that more than one line has or that an earlier run accepted, with their first line: only these can be refused as duplicates."""
    ids = keyed.groupBy("n_event_id").agg(F.min("_ord").alias("_first_ord"), F.count(F.lit(1)).alias("_lines"))
    if loaded_ids is None:
        ids = ids.withColumn("_loaded", F.lit(False))
    else:
        prior = loaded_ids.select(F.col("event_id").alias("n_event_id"), F.lit(True).alias("_known"))
        ids = ids.join(prior, "n_event_id", "left").withColumn("_loaded", F.col("_known").isNotNull())
    return ids.filter((F.col("_lines") > 1) | F.col("_loaded")).select("n_event_id", "_first_ord", "_loaded")


def _first_lines_per_file(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The first line of each repeated id in each file, and whether an earlier file has accepted the id."""
    again = keyed.join(repeated.select("n_event_id", "_loaded"), "n_event_id")
    firsts = again.groupBy("n_event_id", "_file_no", "_loaded").agg(
        F.min("_ord").alias("_first_ord"), F.min_by(F.col("_row_reason").isNull(), F.col("_ord")).alias("_first_ok"),
    )
    # The earliest file whose first line of the id is well formed accepts it.
    accepting = firsts.filter("_first_ok").groupBy("n_event_id").agg(F.min("_file_no").alias("_acc"))
    loaded = F.col("_loaded") | F.coalesce(F.col("_file_no") > F.col("_acc"), F.lit(False))
    return firsts.join(accepting, "n_event_id", "left").select("n_event_id", "_file_no", "_first_ord", loaded.alias("_loaded"))


def classify_events(raw: DataFrame, loaded_ids: DataFrame | None = None, per_file: bool = False) -> DataFrame:
    """Give every line of a staging run its reject reason (null when accepted).

    ``raw`` holds landed lines with ``file_date``. ``loaded_ids`` is the
    ``event_id`` column of everything accepted by earlier runs.

    By default the whole input is one batch. With ``per_file`` every file is
    its own batch, in file order: the result then equals staging the files one
    after another, where an id accepted by an earlier file is a duplicate of a
    loaded event. This lets a stream stage many files in one micro-batch.

    Few ids repeat in most feeds. They are found first, by a shuffle of the ids
    alone, and sent to the lines, which then stay where they are. Only when very
    many repeat are the lines shuffled; those with no usable id bypass that, so a
    flood of blank ids cannot pile up on one reducer.
    """
    lines = normalize_events(with_arrival_order(raw)).withColumn("_row_reason", _row_reason())
    keyed = lines.filter(F.col("n_event_id").isNotNull())
    repeated, group = _stored(_repeated_ids(keyed, loaded_ids), "repeated-ids"), ["n_event_id"]
    few = repeated.count() <= MOST_BROADCAST_IDS
    if per_file:
        group = ["n_event_id", "_file_no"]
        repeated = _stored(_first_lines_per_file(keyed, F.broadcast(repeated) if few else repeated), "first-lines")
        few = repeated.count() <= MOST_BROADCAST_IDS

    reason = (
        F.when(F.col("_row_reason").isNotNull(), F.col("_row_reason"))
        .when(F.col("_ord") != F.col("_first_ord"), F.lit(DUPLICATE_IN_BATCH))
        .when(F.col("_loaded"), F.lit(DUPLICATE_OF_LOADED))
    )
    if few:
        return lines.join(F.broadcast(repeated), group, "left").withColumn("reject_reason", reason).drop("_first_ord", "_loaded")
    # Only the text as delivered and the id travel; the other values are normalised again afterwards.
    text = [*raw.columns, "_file_no", "_ord", "n_event_id", "_row_reason"]
    checked = keyed.select(*text).join(repeated, group, "left").withColumn("reject_reason", reason)
    keyless = lines.filter(F.col("n_event_id").isNull()).withColumn("reject_reason", F.col("_row_reason"))
    return normalize_events(checked.select(*text, "reject_reason").unionByName(keyless.select(*text, "reject_reason")))


def accepted_events(classified: DataFrame) -> DataFrame:
    """Accepted lines with normalised values (``stage_events`` columns)."""
    out = classified.filter(F.col("reject_reason").isNull())
    return out.select(
        *[F.col(f"n_{c}").alias(c) for c in EVENT_FIELDS], "source_file", "line_no"
    ).select(*STAGED_COLUMNS)


def rejected_events(classified: DataFrame) -> DataFrame:
    """Rejected lines with the values exactly as delivered and the first reason that applied."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(*REJECTED_COLUMNS)


def stage_events(raw: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Accepted lines of one staging batch."""
    return accepted_events(classify_events(raw, loaded_ids))


# --- master-data snapshots -------------------------------------------------

def _required(col: Column, what: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(f"snapshot value missing: {what}"))).otherwise(col)


def _strict(text: Column, typed: Column, what: str) -> Column:
    """Typed value, failing the job when present text does not convert."""
    return F.when(text.isNotNull() & typed.isNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), text))).otherwise(typed)


# Per snapshot: (columns upper-cased, columns whose case is kept, typed columns).
SNAPSHOT_SPECS = {
    "ports": (["port_code", "country"], ["port_name"], {}),
    "shippers": (["customer_id"], ["customer_name", "segment"], {}),
    "vessels": (["vessel_id"], ["vessel_name", "imo_no"], {}),
    "containers": (["container_no", "container_type", "owner_type"], [], {"effective_date": "date"}),
    "container_changes": (["container_no", "container_type", "owner_type"], [], {"effective_date": "date"}),
    "voyages": (["voyage_no", "vessel_id", "origin_port", "destination_port"], [],
                {"departure_ts": "timestamp", "arrival_ts": "timestamp"}),
    "shipments": (["booking_ref", "customer_id", "container_no", "voyage_no", "origin_port", "destination_port"], [], {}),
}

# Output column order of each staged snapshot.
STAGED_SNAPSHOT_COLUMNS = {
    "ports": ["port_code", "port_name", "country"],
    "shippers": ["customer_id", "customer_name", "segment"],
    "vessels": ["vessel_id", "vessel_name", "imo_no"],
    "containers": ["container_no", "container_type", "owner_type", "effective_date"],
    "container_changes": ["container_no", "container_type", "owner_type", "effective_date"],
    "voyages": ["voyage_no", "vessel_id", "origin_port", "destination_port", "departure_ts", "arrival_ts"],
    "shipments": ["booking_ref", "customer_id", "container_no", "voyage_no", "origin_port", "destination_port"],
    "tariff_tiers": ["charge_type", "container_type", "from_day", "to_day", "rate_usd"],
}


def type_snapshot(raw: DataFrame, table: str) -> DataFrame:
    """Trim every value, upper-case codes, cast strictly; any missing or bad value fails the step."""
    if table == "tariff_tiers":
        return type_tariff(raw)
    upper_cols, kept, typed = SNAPSHOT_SPECS[table]
    out = {}
    for c in upper_cols:
        out[c] = _required(code(c), f"{table}.{c}")
    for c in kept:
        out[c] = _required(clean(c), f"{table}.{c}")
    for c, kind in typed.items():
        text = clean(c)
        value = parse_strict_date(text) if kind == "date" else parse_strict_ts(text)
        out[c] = _required(_strict(text, value, f"{table}.{c}"), f"{table}.{c}")
    return raw.select(*[out[c].alias(c) for c in STAGED_SNAPSHOT_COLUMNS[table]])


def type_tariff(raw: DataFrame) -> DataFrame:
    """Tariff tiers: ``from_day`` and ``rate_usd`` strict; ``to_day`` null when blank or not an integer (open-ended)."""
    from_text, to_text, rate_text = clean("from_day"), clean("to_day"), clean("rate_usd")
    from_day = _required(_strict(from_text, from_text.try_cast("int"), "tariff_tiers.from_day"), "tariff_tiers.from_day")
    rate = _required(_strict(rate_text, rate_text.try_cast("decimal(10,2)"), "tariff_tiers.rate_usd"), "tariff_tiers.rate_usd")
    to_day = F.when(to_text.rlike(r"^[+-]?[0-9]+\z"), to_text.try_cast("int"))
    return raw.select(
        _required(code("charge_type"), "tariff_tiers.charge_type").alias("charge_type"),
        _required(code("container_type"), "tariff_tiers.container_type").alias("container_type"),
        from_day.alias("from_day"),
        to_day.alias("to_day"),
        rate.alias("rate_usd"),
    )


def slice_since(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """Rows with ``low < col <= high``; either bound may be omitted. Used with batch ids as progress marks."""
    if low is not None:
        df = df.filter(F.col(col) > F.lit(low))
    if high is not None:
        df = df.filter(F.col(col) <= F.lit(high))
    return df
