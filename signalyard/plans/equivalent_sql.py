"""DuckDB SQL reference implementations used to validate query results.

Each file in ``sql/`` is one statement over the input tables, named after its result. A first line of the form
``-- uses: a, b`` declares dependencies on other files, whose results can then be referenced by name.
"""

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def load_statement(name: str) -> str:
    """Load the named SQL statement with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line, _, body = sql.partition("\n")
        if first_line.startswith(_DEPENDENCY_PREFIX):
            sql = body
            for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def find_statement_for_query(query: Callable) -> str | None:
    """Return the SQL statement with the same name as the query function, or None if there is none."""
    return (
        load_statement(query.__name__)
        if (_SQL_DIR / f"{query.__name__}.sql").is_file()
        else None
    )
