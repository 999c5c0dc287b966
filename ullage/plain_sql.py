"""Plain SQL reference definitions of the jobs' results, in the DuckDB dialect.

The `.sql` files next to the jobs define their output and are not optimized for scale. They read the
input tables as views and expect the UTC time zone. In a file, `${name}` expands to the contents of
`name.sql`, and `${name(argument)}` also substitutes the argument for that file's `${argument}`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")


def has_plain_sql(name: str) -> bool:
    """Return whether a result has a SQL definition. Estimates and trained models do not."""
    return name in _SQL_FILES


def render_plain_sql(name: str, argument: str | None = None) -> str:
    """Return the SQL that defines a result, with all includes expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    if argument is not None:
        template = template.replace("${argument}", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: render_plain_sql(*match.groups()), template
    )
