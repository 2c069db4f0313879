"""Plain-SQL statements of what the reports return.

Beside several operators sits a ``<report>.sql`` file: the same report
written as one DuckDB query over the warehouse tables (registered as views
under their table names). They document each report's exact semantics in a
second engine and are what the test-suite compares the Spark plans against.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_definitions() -> dict[str, str]:
    """Map of report name to its SQL text, for every ``.sql`` file in the package."""
    out: dict[str, str] = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
