"""Reference DuckDB SQL that defines the expected result of each exact query.

Each statement is named after its query and stored in the ``sql`` directory next to it. It expresses
the same logic as simply as possible, ignoring scalability, and the tests compare the query against it.

Within a statement, ``$name`` expands to another statement as a subquery, and ``$name(table)`` does
the same with ``table`` substituted for that statement's ``$input``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$(\w+)(?:\((\w+)\))?")


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_sql_definition(name: str, input_table: str | None = None) -> str:
    """Load the named statement and expand its includes. The SQL reads from views named after the datasets."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    if input_table:
        statement = statement.replace("$input", input_table)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_sql_definition(*match.groups())})", statement
    )


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
