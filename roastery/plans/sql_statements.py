"""DuckDB statements for the queries that one short statement over the raw tables can describe.

Each ``<name>.sql`` in this folder runs over views named as the raw tables; the
tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
