"""Plain-SQL statements of what some jobs compute, written for DuckDB over the
raw tables registered as views.  They are the independent, brute-force form of
the job (all pairs, windows over whole sessions) used to check the Spark plans."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
