"""Readers for master-data snapshots and the landed event table.

Snapshots are kept all-text until staging types them. A folder of Parquet
tables and a folder of CSV extracts are both supported; column lists are fixed
here rather than inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column lists of the eight master-data snapshots, in extract order.
SNAPSHOT_COLUMNS = {
    "ports": ["port_code", "port_name", "country"],
    "shippers": ["customer_id", "customer_name", "segment"],
    "vessels": ["vessel_id", "vessel_name", "imo_no"],
    "containers": ["container_no", "container_type", "owner_type", "effective_date"],
    "container_changes": ["container_no", "container_type", "owner_type", "effective_date"],
    "voyages": ["voyage_no", "vessel_id", "origin_port", "destination_port", "departure_ts", "arrival_ts"],
    "shipments": ["booking_ref", "customer_id", "container_no", "voyage_no", "origin_port", "destination_port"],
    "tariff_tiers": ["charge_type", "container_type", "from_day", "to_day", "rate_usd"],
}

EVENT_TABLE = "terminal_events"


def snapshot_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in SNAPSHOT_COLUMNS[table]])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def read_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One master-data snapshot as text, from ``<folder>/<table>.parquet`` or else ``<folder>/<table>.csv``."""
    if table not in SNAPSHOT_COLUMNS:
        raise ValueError(f"unknown snapshot table {table!r}")
    path = f"{folder.rstrip('/')}/{table}"
    if exists(spark, path + ".parquet") or not exists(spark, path + ".csv"):
        return spark.read.parquet(path + ".parquet").select(*SNAPSHOT_COLUMNS[table])
    extract = spark.read.schema(snapshot_schema(table)).option("header", True).option("mode", "FAILFAST")
    return extract.option("escape", '"').option("multiLine", True).csv(path + ".csv")


def read_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed event lines held in ``<folder>/terminal_events.parquet``."""
    return spark.read.parquet(os.path.join(folder, EVENT_TABLE + ".parquet"))

