"""DuckDB SQL stating what the ingest jobs and source checks return, used to test them.

Each `<query>.sql` file holds the final SELECT of one query.  Files that start
with a `-- with:` line name shared definitions (`feed.sql`) whose common table
expressions are placed in front of it.  The SQL runs over the source tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_HEADER = "-- with:"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _ctes(name: str) -> str:
    body = _text(name).strip()
    lines = body.splitlines()
    if lines and lines[0].startswith(_HEADER):
        return "\n".join(lines[1:]).strip()
    return body


def statement(query: str) -> str:
    """The complete SQL for `query`, with its shared definitions in front."""
    body = _text(query).strip()
    lines = body.splitlines()
    if not lines or not lines[0].startswith(_HEADER):
        return body
    deps = [d.strip() for d in lines[0][len(_HEADER):].split(",") if d.strip()]
    parts = [_ctes(d) for d in deps]
    return "WITH " + ",\n".join(parts) + "\n" + "\n".join(lines[1:])


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "feed.sql"
    )
