"""Column lists, schemas and fixed vocabulary shared by the whole package."""

from pyspark.sql import types as T

# The seven business fields of one event line, in file order.
EVENT_FIELDS = ["event_id", "container_no", "event_type", "event_ts", "port_code", "booking_ref", "voyage_no"]

# All-text schema of an event CSV file; never inferred.
EVENT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_FIELDS])

# A landed line: the seven text fields plus where and when it arrived.
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EVENT_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

RAW_COLUMNS = EVENT_FIELDS + ["source_file", "line_no", "received_at", "file_date"]

STAGED_COLUMNS = [
    "event_id", "container_no", "event_type", "event_ts", "port_code", "booking_ref", "voyage_no",
    "source_file", "line_no",
]

REJECTED_COLUMNS = EVENT_FIELDS + ["source_file", "line_no", "reject_reason"]

FACT_COLUMNS = [
    "event_id", "container_no", "version_from", "port_code", "customer_id", "vessel_id", "date_key",
    "event_type", "event_ts", "booking_ref", "voyage_no",
]

# The fact as stored: the reported columns plus the container type of the resolved version.
FACT_STORE_COLUMNS = FACT_COLUMNS + ["container_type"]

CYCLE_COLUMNS = [
    "container_no", "booking_ref", "disc_ts", "gtot_ts", "gtin_ts", "container_type", "customer_id",
    "port_code", "exclude_reason", "cycle_no",
]

CHARGE_COLUMNS = [
    "container_no", "cycle_no", "charge_type", "booking_ref", "container_type", "customer_id", "port_code",
    "start_date", "charge_days", "is_open", "charge_usd", "as_of_date",
]

# Charges as stored: the reported columns plus the start date of the container version at discharge.
CHARGE_STORE_COLUMNS = CHARGE_COLUMNS + ["version_from"]

# Cycles as stored: the reported columns plus the container version at discharge.
CYCLE_STORE_COLUMNS = CYCLE_COLUMNS + ["version_from"]

CHECK_COLUMNS = ["check_name", "severity", "failed_rows", "threshold", "status"]

QUARANTINE_COLUMNS = ["container_no", "booking_ref", "issue", "disc_ts", "gtot_ts", "gtin_ts"]

CONTAINER_DIM_COLUMNS = [
    "container_sk", "container_no", "container_type", "owner_type", "valid_from", "valid_to", "is_current",
]

# Event types the feed may carry.
EVENT_TYPES = ["LOAD", "DISC", "GTOT", "GTIN"]
# Milestones that make up a cycle: discharge, gate-out full, gate-in empty.
MILESTONES = ["DISC", "GTOT", "GTIN"]

DEMURRAGE = "DEMURRAGE"
DETENTION = "DETENTION"

# Reject reasons of staging, in the order they are tested.
MISSING_KEY = "missing key"
INVALID_TIMESTAMP = "invalid timestamp"
INVALID_EVENT_TYPE = "invalid event type"
DUPLICATE_IN_BATCH = "duplicate in batch"
DUPLICATE_OF_LOADED = "duplicate of loaded event"

# Code used for a dimension member that could not be resolved.
UNKNOWN = "UNKNOWN"

# Event timestamps arrive as zoneless local time in exactly this shape.
EVENT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
