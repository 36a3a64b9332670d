"""The queries: reconciliation, finance, features, evaluation and models.

Queries with a fixed answer ship a DuckDB reference SQL file beside their
module, named after the query; ``reference_sql`` finds it anywhere in the
package.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent.parent


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` from anywhere in the package, or None."""
    for path in _HERE.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.rglob("*.sql"))
