"""Reference SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside a job's module is a DuckDB query over the
input tables (registered as views under their table names) that computes
what the job returns, written the plain way: all pairs instead of the grid,
the expanded deal rows instead of per-deal partial sums, ``median`` instead
of narrowing down ranks.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("plans", "sources", "streaming")


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
