"""SQL statements (DuckDB dialect) of what some jobs return, used to test them.

Statements may refer to the building blocks listed in ``BLOCKS``; ``statement`` puts the ones a statement needs in front
of it as common table expressions, so the result runs over the landed tables alone.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent

# Building blocks in dependency order. The fact is Silver with a known location and source.
BLOCKS = [
    "aqi_valid_events",
    "aqi_prior_max",
    "aqi_silver",
    "aqi_fact",
    "weather_document_status",
    "weather_partition_completeness",
    "weather_silver_measures",
    "weather_fact_load",
    "weather_snapshot_runs",
    "weather_snapshot_results",
    "weather_snapshot_silver",
    "weather_daily_then_snapshots",
]
FACT = (
    "SELECT * FROM aqi_silver WHERE city IS NOT NULL AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL AND source IS NOT NULL"
)


def load(name: str) -> str:
    return (FOLDER / f"{name}.sql").read_text()


def _block(name: str) -> str:
    return FACT if name == "aqi_fact" else load(name)


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def statement(name: str) -> str:
    """The named statement with the building blocks it uses prepended."""
    text = load(name)
    needed = set()
    pending = [text]
    while pending:
        current = pending.pop()
        for block in BLOCKS:
            if block not in needed and block != name and re.search(rf"\b{block}\b", current):
                needed.add(block)
                pending.append(_block(block))
    ctes = [f"{b} AS (\n{_body(_block(b))}\n)" for b in BLOCKS if b in needed]
    return ("WITH " + ",\n".join(ctes) + "\n" + _body(text)) if ctes else _body(text)


def names() -> list[str]:
    """Statements of job results (building blocks that are also results included)."""
    blocks_only = {"aqi_valid_events", "aqi_prior_max", "aqi_silver", "weather_document_status",
                   "weather_snapshot_runs", "weather_snapshot_results", "weather_daily_then_snapshots"}
    return sorted(p.stem for p in FOLDER.glob("*.sql") if p.stem not in blocks_only)
