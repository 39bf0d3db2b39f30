"""Reference SQL implementations of the jobs, which the tests run in DuckDB and compare with Spark.

Each `sql/<name>.sql` in a job package contains one SELECT over the input tables. An optional first
line `-- uses: a, b` declares dependencies on other statements, which it can then reference by name.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("shiftgauge.plans", "shiftgauge.streaming")
_USES_DIRECTIVE = "-- uses:"


def has_crosscheck(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return _find_sql_file(name) is not None


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query that includes the statement's dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((path for path in candidates if path.is_file()), None)


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    path = _find_sql_file(name)
    if path is None:
        raise KeyError(f"no SQL statement is named {name}")
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            _collect_statements(dependency.strip(), statements)
    statements[name] = sql
