"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` directory next to the code it describes. They use naive algorithms, such as
bisection or all-pairs comparison, and share no logic with the Spark jobs that are tested against them.
"""

import re
from functools import cache
from pathlib import Path


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its references, ready to run against views named after the raw tables."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each ``$name`` placeholder with the SQL definition of that name."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"\n{load_definition(match[1])}", statement
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
