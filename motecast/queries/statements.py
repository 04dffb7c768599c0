"""Equivalent DuckDB SQL for the queries, used to document and validate their results.

Each statement reads the input tables as views of the same name. Its first line may declare
dependencies on other statements, as in ``-- uses: clean_readings``.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Return a self-contained SQL statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split()
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
