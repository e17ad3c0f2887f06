"""DuckDB SQL stating what some reports return, used as independent tests of the Spark plans.

Each ``sql/<query>.sql`` file holds the final SELECT of one query. Files may
refer to the warehouse layers defined in ``sql/warehouse_layers.sql`` (raw
lines, staged events, snapshots, the container history, the fact, cycles and
charges), which are prepended as common table expressions. Source tables are
read through views named after them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
LAYERS = "warehouse_layers"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != LAYERS)


def reference_sql(name: str) -> str:
    """Complete SQL for one query: the layer definitions followed by its SELECT."""
    return f"WITH RECURSIVE {_read(LAYERS)}\n{_read(name)}"


def with_layers(select: str) -> str:
    """Any SELECT (or further common table expressions starting with a comma) over the warehouse layers."""
    return f"WITH RECURSIVE {_read(LAYERS)}\n{select}"
