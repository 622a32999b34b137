"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job modules states in DuckDB SQL what the
job of that name returns for the default parameters (reference date
2026-07-01, product ``paket``), over views named after the input tables.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
