"""DuckDB statements of what some jobs return, one ``<job>.sql`` file per job.

They run over the input tables registered as views under their own names and
serve as independent checks of the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
