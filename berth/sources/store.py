"""A folder of Parquet tables with atomic, multi-table commits.

Parquet has no MERGE and a table cannot be overwritten while it is read, so
every write goes to a fresh *segment* directory and becomes visible only when a
ledger row naming it is committed. A table is the union of its committed
segments: an append adds a segment, a replace starts a new list. Progress marks
(high-water marks) are committed in the same ledger row as the data they
cover, so rows and marks land together or not at all; a crash between the two
leaves an orphan segment that no reader sees and a retry writes afresh.

The ledger is a folder of small JSON entries written through the Hadoop
FileSystem API, so the root can be any Hadoop-compatible shared folder and a
commit costs no Spark job. Small control logs (the run log) ride in the same
entries. One writer is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")
    return f"{base.rstrip('/')}/berth/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Tables under ``root``; see the module docstring for the commit protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ledger = f"{self.root}/_ledger"
        self._segments: dict[str, list[dict]] = {}
        self._marks: dict[str, object] = {}
        self._logs: dict[str, list[dict]] = {}
        self._seq = 0
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._load()

    # --- ledger --------------------------------------------------------------
    # Ledger entries are small JSON files named by sequence number. Each is
    # written under a temporary name and renamed into place, which is atomic on
    # HDFS-like stores; a half-written entry is never read.
    def _load(self):
        ledger = self._Path(self._ledger)
        if not self._fs.exists(ledger):
            return
        entries = []
        for st in self._fs.listStatus(ledger):
            name = st.getPath().getName()
            if name.endswith(".json"):
                entries.append((int(name[:-5]), st.getPath()))
        for seq, path in sorted(entries):
            stream = self._fs.open(path)
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                text = "".join(iter(reader.readLine, None))
            finally:
                stream.close()
            self._apply(json.loads(text))
            self._seq = max(self._seq, seq)

    def _apply(self, payload: dict):
        for table, change in payload.get("tables", {}).items():
            if change["mode"] == "replace":
                self._segments[table] = list(change["segments"])
            else:
                self._segments[table] = self._segments.get(table, []) + list(change["segments"])
        self._marks.update(payload.get("marks", {}))
        for table, rows in payload.get("logs", {}).items():
            self._logs[table] = self._logs.get(table, []) + list(rows)

    def commit(self, tables: dict | None = None, marks: dict | None = None, logs: dict | None = None):
        """Make written segments, new marks and log rows visible together, in one ledger entry."""
        text = json.dumps({"tables": tables or {}, "marks": marks or {}, "logs": logs or {}}, default=str)
        seq = self._seq + 1
        final = self._Path(f"{self._ledger}/{seq:012d}.json")
        tmp = self._Path(f"{self._ledger}/_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not commit ledger entry {seq} (another writer?)")
        self._seq = seq
        self._apply(json.loads(text))

    def log_rows(self, table: str) -> list[dict]:
        """Rows appended to a log table through :meth:`commit` (small control tables such as the run log)."""
        return list(self._logs.get(table, []))

    # --- data ------------------------------------------------------------------
    def write_segment(self, table: str, df: DataFrame, batch_id: int | None = None, partition_by=None) -> dict:
        """Write ``df`` to a fresh segment of ``table``; invisible until committed."""
        path = f"{self.root}/{table}/seg-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return {"path": path, "batch_id": batch_id}

    def segments(self, table: str) -> list[dict]:
        return list(self._segments.get(table, []))

    def exists(self, table: str) -> bool:
        return table in self._segments

    def read(self, table: str, batches_after=None, batches_upto=None) -> DataFrame | None:
        """Union of committed segments, optionally only batches in ``(after, upto]``; None if never written."""
        segs = self._segments.get(table)
        if segs is None:
            return None
        if batches_after is not None:
            segs = [s for s in segs if s["batch_id"] is not None and s["batch_id"] > batches_after]
        if batches_upto is not None:
            segs = [s for s in segs if s["batch_id"] is not None and s["batch_id"] <= batches_upto]
        if not segs:
            schema = self.spark.read.parquet(self._segments[table][0]["path"]).schema if self._segments[table] else None
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(*[s["path"] for s in segs])

    def segments_holding(self, table: str, keys: DataFrame, key: str) -> list[dict]:
        """Committed segments of ``table`` holding at least one of the ``key`` values in ``keys``.

        A semi join on the key tags each matching row with the segment folder it
        was read from; only the distinct segment names (one per stored batch at
        most) come back to the driver.
        """
        df = self.read(table)
        if df is None:
            return []
        seg = F.regexp_extract(F.col("_metadata.file_path"), r"/(seg-[0-9a-f]+)/", 1)
        hits = (
            df.select(key, seg.alias("_seg")).join(keys.select(key), key, "left_semi")
            .select("_seg").distinct().collect()
        )
        names = {r["_seg"] for r in hits}
        return [sg for sg in self.segments(table) if sg["path"].rstrip("/").rsplit("/", 1)[-1] in names]

    def append(self, table: str, df: DataFrame, batch_id: int | None = None, marks: dict | None = None):
        seg = self.write_segment(table, df, batch_id)
        self.commit({table: {"mode": "append", "segments": [seg]}}, marks)

    def replace(self, table: str, df: DataFrame, batch_id: int | None = None, marks: dict | None = None):
        seg = self.write_segment(table, df, batch_id)
        self.commit({table: {"mode": "replace", "segments": [seg]}}, marks)

    def mark(self, name: str, default=None):
        return self._marks.get(name, default)
