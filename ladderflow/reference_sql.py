"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file next to the module that computes the query holds one
statement over the stored tables registered as views under their own names.
A file whose first line is ``-- with: <name>`` builds on the common table
expressions of ``_<name>.sql`` in the same folder tree. The test suite runs
the statements in DuckDB and compares them with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _prefix(name: str) -> str:
    matches = list(_ROOT.rglob(f"_{name}.sql"))
    if len(matches) != 1:
        raise FileNotFoundError(f"no single common table file for {name!r}")
    return matches[0].read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        if path.name.startswith("_"):
            continue
        text = path.read_text()
        first, _, rest = text.partition("\n")
        if first.startswith("-- with:"):
            text = "WITH " + _prefix(first.split(":", 1)[1].strip()).rstrip() + "\n" + rest
        out[path.stem] = text
    return out
