"""Reference DuckDB SQL that defines each job's expected output, querying the input tables by name.

Each job's statement is stored in ``<job>.sql`` next to its code. The files in ``shared`` define reusable
relations, which are prepended as CTEs to the statements that reference them.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent

# In dependency order: each relation may reference those listed before it.
_SHARED_RELATIONS = (
    "cleaning_stages",
    "cleaned_lines",
    "spaced_lines",
    "line_markup",
    "timed_events",
    "usable_events",
    "event_deliveries",
    "decoded_records",
    "ok_records",
    "first_tries",
    "timed_documents",
    "checked_stats",
    "checked_overviews",
    "ok_snapshots",
    "conformed_writes",
    "hourly_volume",
)


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job, keyed by job name."""
    sql_files = (
        path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent.name != "shared"
    )
    return {
        path.stem: with_shared_relations(path.read_text("utf-8")) for path in sql_files
    }


def with_shared_relations(query: str) -> str:
    """Prepend CTEs for the shared relations that the query depends on, directly or transitively."""
    ctes = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            body = (_PLANS_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
