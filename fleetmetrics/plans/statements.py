"""Loader for the reference SQL of the built-in queries.

Statements reference telemetry tables by name and other statements' results as ``${name}``.
"""

from __future__ import annotations

import re
from importlib import resources

_STATEMENT_REF_PATTERN = re.compile(r"\$\{(\w+)\}")


def render_statement(name: str) -> str:
    """Load a DuckDB SQL statement, recursively inlining referenced statements as subqueries."""
    template = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _STATEMENT_REF_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )
