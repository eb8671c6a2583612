"""DuckDB reference SQL for queries whose result SQL can state.

Each ``plans/sql/<query>.sql`` file, and each statement assembled in
``plans/reference_queries.py``, computes one query's result over views
named after the tables (``feed_actions``, ``message_actions``, ``experiments``)
with the jobs' default parameters. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL: the ``.sql`` files plus the assembled statements."""
    from feedscope.plans.reference_queries import ALIASES, reference_constants

    folder = resources.files("feedscope.plans") / "sql"
    out = {p.name[: -len(".sql")]: p.read_text() for p in sorted(folder.iterdir(), key=lambda x: x.name) if p.name.endswith(".sql")}
    out.update(reference_constants())
    # Single-step jobs that are the same computation as a larger query share its statement.
    out.update({alias: out[name] for alias, name in ALIASES.items() if name in out})
    return out
