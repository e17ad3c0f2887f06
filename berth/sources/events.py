"""The event feed: which delivered lines count as loaded, and reading event files.

A terminal delivers one CSV file per day, named ``events_YYYY-MM-DD.csv``. Other
names (temporary copies, undashed dates, browser-style duplicates) are stray
and never loaded. A path may be delivered more than once; only its earliest
delivery counts, and a later delivery of a known path is ignored even when its
content differs.

A *landed line* carries the seven text fields exactly as delivered plus
``source_file``, ``line_no`` (1-based) and ``received_at``. Landed lines come
either from a table that already holds them or from a directory of CSV files
(:func:`read_event_csv`).
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import EVENT_CSV_SCHEMA, EVENT_FIELDS, RAW_COLUMNS

# Exactly events_YYYY-MM-DD.csv; the date must also be a real calendar date.
EVENT_FILE_PATTERN = r"^events_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def file_date_of(path_col) -> F.Column:
    """Date in an event file name, or null when the name is not an event file name.

    The pattern fixes the shape (four, two and two digits), so the cast only
    has to reject impossible dates such as 2026-02-30.
    """
    path = F.col(path_col) if isinstance(path_col, str) else path_col
    text = F.regexp_extract(F.substring_index(path, "/", -1), EVENT_FILE_PATTERN, 1)
    return F.when(text != F.lit(""), text.try_cast("date"))


def _as_date(d):
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def _deliveries(landed: DataFrame, until=None, from_date=None, copies: bool | None = None) -> DataFrame:
    """The earliest delivery of each properly named path dated within ``[from_date, until]``, found in one look at the lines.

    Returns ``source_file, file_date, _at`` (delivery time in microseconds), ``_lines`` and ``_numbers``, its distinct line
    numbers; there are fewer of these where a line was landed more than once. They are counted exactly, in bitmaps of 32,768
    numbers each, unless ``copies`` is False.
    """
    key, lines = ["source_file", "received_at"], F.count(F.lit(1)).alias("_lines")
    if copies is False:
        counts = landed.groupBy(*key).agg(lines).withColumn("_numbers", F.col("_lines"))
    else:
        numbers = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("_numbers")
        blocks = landed.groupBy(*key, F.bitmap_bucket_number("line_no")).agg(lines, numbers)
        counts = blocks.groupBy(*key).agg(F.sum("_lines").alias("_lines"), F.sum("_numbers").alias("_numbers"))
    files = counts.groupBy("source_file").agg(F.min(F.struct(F.unix_micros("received_at").alias("_at"), "_lines", "_numbers")).alias("_first"))
    files = files.select("source_file", file_date_of("source_file").alias("file_date"), "_first.*").filter(F.col("file_date").isNotNull())
    until, from_date = _as_date(until), _as_date(from_date)
    if until is not None:
        files = files.filter(F.col("file_date") <= F.lit(until))
    if from_date is not None:
        files = files.filter(F.col("file_date") >= F.lit(from_date))
    return files


def _lines_of(landed: DataFrame, deliveries: list) -> DataFrame:
    """All lines of some `_deliveries` in the raw-layer columns, each line once."""
    if not deliveries:
        landed = landed.limit(0)  # then Spark opens no file
    # As one literal, the small table needs no Python workers.
    rows = F.lit(json.dumps([{name: d[name] for name in ("source_file", "file_date", "_at")} for d in deliveries], default=str))
    files = landed.sparkSession.range(0, 1, 1, 1).select(F.inline(F.from_json(rows, "array<struct<source_file string, file_date date, _at long>>")))
    files = files.select("source_file", "file_date", F.timestamp_micros("_at").alias("received_at"))
    lines = landed.join(F.broadcast(files), ["source_file", "received_at"]).select(*RAW_COLUMNS)
    # Lines equal in path, delivery time and line number are exact copies, so a distinct over all columns
    # collapses them; unlike dropDuplicates it plans as a hash aggregate with map-side combining.
    return lines.distinct() if any(d["_lines"] > d["_numbers"] for d in deliveries) else lines


def eligible_lines(landed: DataFrame, until=None, from_date=None, copies: bool | None = None) -> DataFrame:
    """Landed lines of properly named files, dated within ``[from_date, until]``, earliest delivery per path.

    Exact copies of a line (same path, delivery time and line number) collapse to one. ``copies=False`` says that there are
    none; otherwise the line numbers are looked through first, as most feeds hold none and then need no shuffle.
    Returns the raw-layer columns: the seven text fields, lineage and ``file_date``.
    """
    return _lines_of(landed, _deliveries(landed, until, from_date, copies).collect())


def lines_to_load(landed: DataFrame, manifest: DataFrame | None, raw: DataFrame | None, until=None, from_date=None,
                  copies: bool | None = None, whole: bool = True) -> tuple[DataFrame, bool]:
    """The `eligible_lines` not loaded before, and whether some continue a delivery that was loaded in part.

    A delivery may land in several pieces and arrives whole; a later delivery of a known path is refused. What is new is
    decided on the table of deliveries, so only files with something to load are read again. With ``whole``, ``landed`` holds
    everything that has landed so far, and deliveries with no more lines than the manifest counts are complete.
    """
    files = _deliveries(landed, until, from_date, copies)
    if manifest is None:
        return _lines_of(landed, files.collect()), False
    known = manifest.select("source_file", F.unix_micros("received_at").alias("_loaded_at"), F.col("row_count").alias("_loaded"))
    more = (F.col("_at") == F.col("_loaded_at")) & (F.col("_numbers") > F.col("_loaded") if whole else F.lit(True))
    found = files.join(known, "source_file", "left").filter(F.col("_loaded_at").isNull() | more).collect()
    unknown = _lines_of(landed, [d for d in found if d["_loaded_at"] is None])
    partly = [d for d in found if d["_loaded_at"] is not None]  # none on most days
    if not partly:
        return unknown, False
    key = ["source_file", "received_at", "line_no"]
    loaded = _lines_of(raw.drop("file_date"), partly).select(*key)
    return unknown.unionByName(_lines_of(landed, partly).join(loaded, key, "left_anti").select(*RAW_COLUMNS)), True


def redelivered_lines(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """All lines of the latest delivery of every loaded path that was delivered again after the delivery in force."""
    latest = landed.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    in_force = manifest.select("source_file", F.col("received_at").alias("_in_force"))
    again = latest.join(in_force, "source_file").filter(F.col("received_at") > F.col("_in_force"))
    lines = landed.join(again, ["source_file", "received_at"], "left_semi").withColumn("file_date", file_date_of("source_file"))
    return lines.select(*RAW_COLUMNS).distinct()


def merged_manifest(rows: DataFrame) -> DataFrame:
    """One row per path out of the manifest rows of its pieces."""
    return rows.groupBy("source_file", "file_date", "received_at").agg(F.sum("row_count").alias("row_count"), F.max("batch_id").alias("batch_id"))


def manifest_rows(lines: DataFrame) -> DataFrame:
    """One row per path in ``lines`` with its delivery time and line count."""
    return lines.groupBy("source_file", "file_date", "received_at").agg(F.count(F.lit(1)).alias("row_count"))


# Names that event files can have; other files in a folder are never opened.
EVENT_FILE_GLOB = "events_[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].csv"


def _within(spark: SparkSession, path: F.Column, directory: str) -> F.Column:
    """A file's path within ``directory``, whatever scheme and authority Spark puts before it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory).toUri().getPath().rstrip("/") + "/"
    return F.substring(path, F.locate(root, path) + len(root), F.length(path))


def read_event_csv(spark: SparkSession, directory: str, line_breaks: bool = True) -> DataFrame:
    """Landed lines from a directory tree of delivered CSV files (header row, fixed all-text schema).

    ``source_file`` is the path within the directory, ``received_at`` the file's modification time and ``line_no`` the data
    line's position in its file. Quoted fields may hold commas, doubled quotes and, with ``line_breaks``, line breaks; a
    file is then read by one task. Without, several tasks share a large file.
    """
    path = F.col("_metadata.file_path")
    df = (
        spark.read.schema(EVENT_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", EVENT_FILE_GLOB)
        .csv(directory)
        .select(
            *EVENT_FIELDS,
            _within(spark, path, directory).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    # A split's rows are read in file order by one task, so they hold consecutive ids: a line's place in its
    # split is its id minus the split's first id. Earlier splits of the same file (by block start) add their
    # line counts. The split table has one row per split, so no task ever holds a whole file.
    splits = df.groupBy("source_file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = F.col("_seq") - F.col("_first") + F.col("_before") + 1
    return df.join(splits, ["source_file", "_block"]).withColumn("line_no", line_no.cast("int")).select(
        *EVENT_FIELDS, "source_file", "line_no", "received_at")


def list_event_files(spark: SparkSession, directory: str) -> DataFrame:
    """``source_file, received_at`` of every event file under ``directory``, without reading contents.

    Used to record files without lines in the manifest.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", EVENT_FILE_GLOB)
        .load(directory)
        .select(_within(spark, F.col("path"), directory).alias("source_file"), F.col("modificationTime").alias("received_at"))
    )
