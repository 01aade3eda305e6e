"""Plain-SQL statements of what some jobs compute, kept beside them as ``<job>.sql``.

They are written for DuckDB over the same Parquet tables (as views named
after the tables, session time zone UTC) and serve as independent checks.
"""

from __future__ import annotations

from importlib import resources

# Columns stamped with the time of the run; statements leave them out.
WALL_CLOCK_COLUMNS = {"loaded_at", "load_dts"}


# Streams whose final result is stated by the statement of their batch twin.
SAME_RESULT = {
    "deal_history_stream": "deal_history",
    "deal_current_state_stream": "deal_current_state",
    "outcome_stream": "feed_outcomes",
}


def statement(name: str) -> str:
    name = SAME_RESULT.get(name, name)
    return resources.files("feedloom.plans").joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    files = [p.name[:-4] for p in resources.files("feedloom.plans").iterdir() if p.name.endswith(".sql")]
    return sorted([*files, *SAME_RESULT])
