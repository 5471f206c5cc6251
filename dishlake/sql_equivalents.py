"""Equivalent DuckDB SQL queries over an export's tables, used to validate job results.

Each query is stored in the ``sql`` folder of its job's package and uses the default parameters.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_sql(job: str) -> str:
    """Load a job's SQL, replacing each ``-- include <name>`` line with that file's contents."""
    lines = _SQL_FILES[job].read_text(encoding="utf-8").splitlines()
    return "\n".join(
        load_sql(line.split()[-1]) if line.lstrip().startswith("-- include ") else line
        for line in lines
    )
