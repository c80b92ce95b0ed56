"""Reference SQL for DuckDB, stating what a query returns.

Each ``<name>.sql`` beside this module states what one query returns,
independently of the Spark code, over the tables by their names
(``trip_records``, ``taxi_zones``, ``landing_listing``, ...).  A report's
SQL reads its view by name; :func:`reference_sql` puts the view's SQL in
front as a CTE.  ``{as_of_year}`` is filled in with the year window's end.
"""

from __future__ import annotations

from pathlib import Path

from farebox.operators.cleaning import current_year
from farebox.plans.reports import REPORTS

SQL_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str, as_of_year: int | None = None) -> str:
    """DuckDB SQL stating what view or report ``name`` returns."""
    year = current_year() if as_of_year is None else as_of_year
    text = _read(name).replace("{as_of_year}", str(year))
    if name in REPORTS:
        view = REPORTS[name][1]
        head = f"WITH {view} AS (\n{_read(view)}\n)"
        body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).lstrip()
        if body.upper().startswith("WITH "):
            return f"{head},\n{body[5:]}"
        return f"{head}\n{body}"
    return text


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
