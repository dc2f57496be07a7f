"""Plain-SQL statements of what each named query returns.

The files in ``sql/`` state each query's result in portable SQL over the
input tables (``order_detail``, ``reviews`` and the stored fact tables,
registered under those names), written straight from the rules of the
facts rather than from the Spark plans.  The test suite runs them in DuckDB
and compares with the Spark queries.

A file may include another with ``{{name}}``; an included query becomes a
parenthesised subquery, while the fragments ``recode`` and ``time_labels``
are pasted as expressions.  ``{{name: a=b}}`` includes ``name`` with every
nested include of ``a`` replaced by ``b`` (used for the incremental window).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"recode", "time_labels"}
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*(?::([^}]*))?\}\}")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def render(name: str, substitutions: dict[str, str] | None = None) -> str:
    """The self-contained SQL text of ``name``."""
    subs = dict(substitutions or {})
    if name in subs:
        target = subs.pop(name)
        subs = {k: v for k, v in subs.items() if v != target}
        name = target
    text = _body((SQL_DIR / f"{name}.sql").read_text())

    def expand(match: re.Match) -> tuple[str, str]:
        inner = match.group(1)
        nested = dict(subs)
        if match.group(2):
            for pair in match.group(2).split(","):
                a, b = (x.strip() for x in pair.split("="))
                nested[a] = b
        return inner, render(inner, nested)

    whole = _INCLUDE.fullmatch(text)
    if whole:
        return expand(whole)[1]

    def include(match: re.Match) -> str:
        inner, sql = expand(match)
        return sql if inner in FRAGMENTS else f"(\n{sql}\n)"

    return _INCLUDE.sub(include, text)
