"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the topic tables as views named after them and
returns the rows the job of the same name should return. Tests run them next to
the Spark jobs and compare.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
