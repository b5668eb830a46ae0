"""DuckDB statements that restate what some jobs return, used to test them.

Each ``<job>.sql`` file runs over views named after the raw tables.
"""

from __future__ import annotations

from importlib import resources


def restatement(job: str) -> str:
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
