"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each file can read the input tables and the results of the dependencies in its `-- uses:` line.
A `{name}` placeholder expands to that full statement, so it can run on tables the file redefines.
"""

from __future__ import annotations

import re
from importlib import resources

_SPACE = r"[\t-\r\x85\pZ]"
_PATTERNS = {
    ":outer_space": f"'^{_SPACE}+|{_SPACE}+$'",
    ":number": rf"'^{_SPACE}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_SPACE}*$'",
}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named file, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, re.sub(r"\{(\w+)\}", lambda match: build_statement(match[1]), sql)
        )

    add_cte(name)
    sql = "WITH " + ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    for placeholder, pattern in _PATTERNS.items():
        sql = sql.replace(placeholder, pattern)
    return f"{sql}\nSELECT * FROM {name}"
