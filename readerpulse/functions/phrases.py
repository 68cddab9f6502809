"""Text classification using ordered substring rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def first_match(
    column: str,
    rules: Iterable[tuple[str, str]],
    default: str,
    exact: Mapping[str, str] | None = None,
) -> Column:
    """Return the label of the first ``(phrase, label)`` rule whose phrase is a substring of the column value.

    ``exact`` maps exact values to labels and takes precedence over ``rules``.
    """
    cases = [
        (f"{column} = {sql_text(value)}", label)
        for value, label in (exact or {}).items()
    ]
    cases += [
        (f"contains({column}, {sql_text(phrase)})", label) for phrase, label in rules
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_text(label)}" for condition, label in cases
    )
    return F.expr(f"CASE {when_clauses} ELSE {sql_text(default)} END")
