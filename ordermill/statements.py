"""Reference SQL statements that define each query's expected results, in DuckDB's dialect.

They are stored in the ``sql`` folder next to each query's code and serve as its executable specification.
A ``{{ name }}`` placeholder includes another statement as a subquery.
"""

import functools
import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{ (\w+) \}\}")


@functools.cache
def _statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    sql = _statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match.group(1))})", sql)
