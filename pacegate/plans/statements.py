"""Reference SQL that defines each job's expected output for the tests.

Each statement is stored in its area's ``sql`` folder. It targets DuckDB in UTC, reads views named
after the input tables, and favours simplicity over scalability. A first line of the form
``-- uses: a, b`` declares dependencies on other statements, which it reads as tables.
"""

import re
from functools import cache
from importlib import resources

from pacegate.plans.catalog import AREAS


@cache
def statement_texts() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    folders = [resources.files(f"pacegate.{area}") / "sql" for area in AREAS]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    header_match = re.match(r"-- uses: (.+)", statement_texts()[name])
    direct_deps = header_match.group(1).split(", ") if header_match else []
    return [
        *dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def load_sql_statement(name: str) -> str:
    """Load the statement in ``NAME.sql`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{statement_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
