"""Small made-up feeds and master data for tests; none of it is real shipping data."""

from __future__ import annotations

import datetime as _dt

from berth.schemas import LANDED_SCHEMA
from berth.sources.tables import snapshot_schema

RECEIVED = _dt.datetime(2026, 7, 1, 2, 0, 0)


def landed(spark, files: dict[str, list[tuple]], received=RECEIVED):
    """Landed lines: ``files`` maps a path to its lines (seven text fields each)."""
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            rows.append((*line, path, n, received + _dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def snapshot(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, snapshot_schema(table))


# A tariff invented for these tests (USD per day): each type has free days, a middle rate and a last rate.
TARIFF = [
    ("DEMURRAGE", "20DC", "1", "4", "0"), ("DEMURRAGE", "20DC", "5", "9", "35"), ("DEMURRAGE", "20DC", "10", None, "95"),
    ("DEMURRAGE", "40DC", "1", "4", "0"), ("DEMURRAGE", "40DC", "5", "9", "55"), ("DEMURRAGE", "40DC", "10", "", "110"),
    ("DEMURRAGE", "40HC", "1", "3", "0"), ("DEMURRAGE", "40HC", "4", "8", "65"), ("DEMURRAGE", "40HC", "9", "open", "150"),
    ("DEMURRAGE", "40RF", "1", "2", "0"), ("DEMURRAGE", "40RF", "3", "6", "130"), ("DEMURRAGE", "40RF", "7", None, "260"),
    ("DETENTION", "20DC", "1", "6", "0"), ("DETENTION", "20DC", "7", "12", "25"), ("DETENTION", "20DC", "13", None, "75"),
    ("DETENTION", "40DC", "1", "6", "0"), ("DETENTION", "40DC", "7", "12", "40"), ("DETENTION", "40DC", "13", None, "85"),
    ("DETENTION", "40HC", "1", "6", "0"), ("DETENTION", "40HC", "7", "12", "45"), ("DETENTION", "40HC", "13", None, "105"),
    ("DETENTION", "40RF", "1", "3", "0"), ("DETENTION", "40RF", "4", "9", "90"), ("DETENTION", "40RF", "10", None, "210"),
]
