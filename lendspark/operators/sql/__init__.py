"""Reference SQL (DuckDB dialect) stating what some queries return, used to test the Spark jobs.

Each file is named after the query it states and reads the tables as views named like the exports,
with the queries' default parameters written in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
