"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each file is named after the report it computes; tables are referenced by
their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
