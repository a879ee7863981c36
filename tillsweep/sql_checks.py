"""Independent reference implementations of the queries in DuckDB SQL.

Each `NAME.sql` is stored next to the query `NAME` and references the input tables by name. It can
use `${other}` to inline another statement as a subquery. Only the tests run this SQL, never jobs.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _load_sql_templates() -> dict[str, Template]:
    return {
        path.stem: Template(path.read_text())
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_check_sql(name: str) -> bool:
    return name in _load_sql_templates()


def render_check_sql(name: str) -> str:
    """Return a query's reference SQL with all subquery placeholders expanded."""
    template = _load_sql_templates()[name]
    return template.substitute(
        {
            subquery: f"({render_check_sql(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
