"""Reference SQL for the plans, used to test them against an independent engine.

Each ``<name>.sql`` file beside the plan modules states in plain SQL what one
query returns, over views named after the input tables.  Shared definitions
(the clean bars, the eligible set, the model input) live in fragment files
whose names start with ``_`` and are spliced in as ``{fragment}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL text of query ``name`` with its fragments expanded."""
    return expand(_read(name))


def expand(text: str) -> str:
    """Replace every ``{fragment}`` in ``text`` with that shared definition."""
    for _ in range(5):
        expanded = _PLACEHOLDER.sub(lambda m: _read(f"_{m.group(1)}").strip(), text)
        if expanded == text:
            break
        text = expanded
    return text


def available() -> list[str]:
    """Names of all queries that have a reference SQL file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
