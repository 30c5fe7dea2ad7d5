"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` holds the final step of one query; the shared steps
(current records, flattened evidence, verdict, annotated lines) are in
``sql/_evidence.sql`` and are prefixed to every query.  The SQL runs over
views named like the input tables and serves as an independent statement of
the results for the test suite.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_STEPS = "_evidence.sql"


def reference_sql() -> dict[str, str]:
    """Query name -> complete reference SQL."""
    prelude = (SQL_DIR / SHARED_STEPS).read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text().strip()
        out[path.stem] = prelude.rstrip() + "\n" + body + "\n"
    return out
