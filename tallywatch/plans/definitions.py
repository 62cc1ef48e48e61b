"""Reference queries in DuckDB SQL that define each job's expected output.

The queries favor clarity over performance. They run in UTC against views named after the raw tables.
Tests compare each job's output with its query. ``${name}`` inlines another definition as a subquery.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` and expand its references recursively, searching ``extra_dirs`` before ``SQL_DIR``."""
    for directory in (*extra_dirs, SQL_DIR):
        if (path := directory / f"{name}.sql").exists():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_sql_definition(match[1], *extra_dirs)})",
                template,
            )
    raise FileNotFoundError(f"There is no SQL definition of {name}.")
