"""Reference DuckDB SQL that defines the expected result of each deterministic query.

The statements are stored in the `sql` directory next to each query module. They favour readability
over performance and are the executable specification that the Spark jobs are tested against.
A first line of `-- uses: a, b` declares a statement's dependencies, and `${name}` is replaced with
the contents of another SQL file.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_query_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_SQL_FILES)


def load_query(name: str) -> str:
    """Return the query with its dependencies as CTEs. It reads from views named after the input tables."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{_render_sql(step)})"
        for step in dict.fromkeys(_steps(name))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    first_line = _SQL_FILES[name].read_text().partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [*(step for dep in deps for step in _steps(dep.strip())), name]


def _render_sql(name: str) -> str:
    template = Template(_SQL_FILES[name].read_text())
    return template.safe_substitute(
        {include: _render_sql(include) for include in template.get_identifiers()}
    )
