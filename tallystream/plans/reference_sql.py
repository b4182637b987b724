"""DuckDB statements that state what some queries return.

Each ``<query>.sql`` file in ``plans/sql`` is written over the tables as
views named after them, with the queries' default parameters. They serve as
independent checks of the Spark plans on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its DuckDB statement."""
    folder = resources.files("tallystream.plans") / "sql"
    return {entry.name.removesuffix(".sql"): entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
