"""DuckDB statements that state what some queries return, used as test oracles.

Each ``sql/<query>.sql`` file reads the input tables registered as views
under their own names.  Files whose name starts with ``_`` are shared
fragments; ``{name}`` in a statement is replaced by fragment ``_name.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for key, fragment in _fragments().items():
        text = text.replace("{" + key + "}", fragment)
    return text


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
