"""Numeric expressions that must not be affected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.config import HIGH, LOW, MEDIUM


def rounded_share(numerator: str, denominator: str, scale: int) -> Column:
    """Compute ``scale * numerator / denominator`` for two counts, rounded half up using integer arithmetic."""
    return F.expr(
        f"({2 * scale} * ({numerator}) + ({denominator})) div (2 * ({denominator}))"
    )


def engagement_bin(value: str, low: str, high: str) -> Column:
    """Assign a value to an engagement bin. High is checked first, so if all readers tie they are all High."""
    return F.expr(
        f"CASE WHEN {value} >= {high} THEN '{HIGH}' WHEN {value} > {low} THEN '{MEDIUM}' ELSE '{LOW}' END"
    )
