"""Reference SQL for the jobs, as DuckDB statements over the input tables.

Each ``<query>.sql`` file beside the job modules states, in one statement
written independently of the Spark code, what the job of that name returns.
The tables are expected as views named like the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("raincanopy.plans")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
