"""Reference SQL for the reports, as an independent statement of their results.

Each ``sql/<name>.sql`` file states one report in plain SQL over the raw
tables registered as views under their names (``order_feed``,
``landing_files``, ``sensor_log``). It is run by a second engine (DuckDB) in the tests and
compared with the Spark job's rows. Shared definitions -- ``silver``, the
daily ``trend`` rows the ``monthly`` sales, the ``delivered`` versions -- are prepended as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared definitions: name -> (file, definitions it needs first).
SHARED = {
    "silver": ("silver", ()),
    "trend": ("anomaly_trend_rows", ("silver",)),
    "monthly": ("monthly_sales", ("silver",)),
    "delivered": ("delivered", ()),
}
_USES = re.compile(r"\b(?:FROM|JOIN)\s+(silver|trend|monthly|delivered)\b", re.IGNORECASE)


def reference_text(file: str) -> str:
    """The SQL text of one file, without shared definitions."""
    return (SQL_DIR / f"{file}.sql").read_text().strip()


def _needed(body: str) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        file, deps = SHARED[name]
        for dep in deps:
            visit(dep)
        if name not in order:
            order.append(name)

    for name in _USES.findall(body):
        visit(name.lower())
    return order


def reference_sql(name: str) -> str:
    """The full SQL text of report ``name``, shared definitions included."""
    body = reference_text(name)
    ctes = [f"{n} AS (\n{reference_text(SHARED[n][0])}\n)" for n in _needed(body)]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    shared_files = {f for f, _ in SHARED.values()} - {"monthly_sales"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared_files)


def shared_sql(name: str) -> str:
    """The SQL text of one shared definition (``silver``, ``trend``, ``monthly``)."""
    return reference_text(SHARED[name][0])
