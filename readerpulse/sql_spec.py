"""Reference SQL statements for validating job results with DuckDB.

Each package keeps its statements in a ``sql`` directory. They query the input tables by name and may contain:

* ``{run_date}``: the run date, as a date literal;
* ``{usage_master}``: the named statement, inlined for the same run date;
* ``{usage_master:2024-01-29}``: the named statement, inlined for the given run date.
"""

import re
from datetime import date
from pathlib import Path

from readerpulse.config import DEFAULT_RUN_DATE

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?::([0-9-]+))?\}")


def statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"), run_date)


def expand_placeholders(sql: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Recursively expand the run date and statement placeholders in ``sql``."""

    def expand(placeholder: re.Match[str]) -> str:
        name, date_override = placeholder.groups()
        if name == "run_date":
            return f"DATE '{run_date}'"
        return load_statement(
            name, date.fromisoformat(date_override) if date_override else run_date
        )

    return _PLACEHOLDER.sub(expand, sql)
