"""Reference DuckDB SQL for the plans, used both as documentation and to compute expected results in tests.

Each `sql/<name>.sql` file contains one SELECT. An optional first line such as `-- uses: sales, storage`
declares the other files it depends on, which are included as CTEs.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def _collect_definitions(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            _collect_definitions(dependency.strip(), ctes)
    ctes[name] = sql


def has_sql(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def prepend_ctes(query: str, *dependencies: str) -> str:
    """Prefix `query` with a WITH clause that defines its direct and transitive dependencies."""
    ctes: dict[str, str] = {}
    for name in dependencies:
        _collect_definitions(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return prepend_ctes(f"SELECT * FROM {name}", name)
