"""Load the reference DuckDB SQL that the tests use to verify Spark query results.

A query's SQL is stored at ``sql/<function name>.sql`` in the query's package. A directive such as
``-- uses: bars as series, indicators`` prepends definitions from ``operators/sql`` as
common table expressions (CTEs); ``as`` adds an alias.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_duckdb_statement(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has none. The SQL expects views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (path := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    sql = path.read_text(encoding="utf-8")
    definitions = {}
    _add_definitions(sql, definitions)
    if not definitions:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _add_definitions(sql: str, definitions: dict[str, str]) -> None:
    for directive in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            if name not in definitions:
                body = (files("barwright.operators") / "sql" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                _add_definitions(body, definitions)
                definitions[name] = body
            if alias:
                definitions[alias] = f"SELECT * FROM {name}\n"
