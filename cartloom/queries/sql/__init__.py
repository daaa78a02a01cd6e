"""Independent DuckDB SQL reference implementations of the queries, one file per result.

The statements read the input tables through views of the same name. A file can reference the
result of another by putting that file's name in double braces.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> set[str]:
    """Return the names of the available SQL statements."""
    return {
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Return the named SQL statement with its references inlined as subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
