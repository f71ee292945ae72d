"""DuckDB SQL stating what each job returns, used to check the Spark jobs.

Each ``<query>.sql`` file is one SELECT over the raw tables registered as
views under their own names. Files whose names start with ``_`` are shared
common-table-expression fragments, pulled in with ``{{fragment}}``.
``${salt}`` stands for the privacy salt.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand(text: str, depth: int = 0) -> str:
    """``text`` with its ``{{fragment}}`` references replaced."""
    if depth > 10:
        raise ValueError("SQL fragments nest too deeply")
    return _INCLUDE.sub(lambda m: expand((SQL_DIR / f"_{m.group(1)}.sql").read_text().strip(),
                                          depth + 1), text)


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str, salt: str = "") -> str:
    """The full SQL of query ``name`` with fragments expanded and the salt filled in."""
    text = expand((SQL_DIR / f"{name}.sql").read_text())
    return text.replace("${salt}", salt.replace("'", "''"))
