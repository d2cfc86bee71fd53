"""Reference implementations of the queries in DuckDB SQL over the raw tables, used to validate the Spark results.

The statements are written for clarity, not scalability. Each is stored next to its query in a file
named after what it computes. In a template, ``{{ other }}`` expands to another file's SQL in
parentheses, and ``{{ other(x) }}`` also substitutes ``x`` for that file's ``$cell`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{ (\w+)(?:\((.*?)\))? \}\}")


def render_sql(name: str) -> str:
    """Render the named template as self-contained SQL, expanding includes recursively."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{render_sql(match[1]).replace('$cell', match[2] or '')}\n)"

    return _INCLUDE.sub(expand_include, _load_sql_templates()[name])


def names() -> list[str]:
    """Return the sorted names of all SQL templates."""
    return sorted(_load_sql_templates())


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8").strip()
        for file in Path(__file__).parent.rglob("*.sql")
    }
