"""DuckDB SQL stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the input tables as views under their own
names (``ledger_posted``, ``account_map``, ...) and returns the job's rows.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("grandlivre") / "sql"
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


ORACLE_SQL: dict[str, str] = _load()
