"""Quartile and outlier threshold expressions over pre-ranked values.

``ranked_col`` names a column indexed by zero-based rank: either a sorted array, or a map containing
only the ranks from `quartile_ranks`. ``count_col`` holds the number of values in the group.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MIN_BIGINT = -(2**63)

# Relative tolerance for floating-point comparisons. Means are fractions stored as doubles, so
# values this close represent the same fraction and differ only by rounding error.
_ROUNDING_TOLERANCE = 2.0**-49


class OutlierRule(StrEnum):
    """The quartile that is doubled to get the outlier threshold, as SQL for its index."""

    NONE = "int(NULL)"
    MEDIAN = "2"
    UPPER_QUARTILE = "3"


def _interpolation_ranks(count_col: str, q: int | str) -> tuple[str, str, str]:
    """Return SQL for the ranks around quartile ``q`` and its offset from the lower, in quarters."""
    position = f"({q} * ({count_col} - 1))"
    return f"({position} div 4)", f"(({position} + 3) div 4)", f"({position} % 4)"


def _quartile_times_four_sql(
    ranked_col: str, count_col: str, q: int | str, numeric_type: str
) -> str:
    lower, upper, offset = _interpolation_ranks(count_col, q)
    return (
        f"((4 - {offset}) * cast({ranked_col}[{lower}] AS {numeric_type})"
        f" + {offset} * cast({ranked_col}[{upper}] AS {numeric_type}))"
    )


def quartile_ranks(count_col: str) -> list[str]:
    """Return SQL for the ranks needed to compute the minimum, three quartiles and maximum."""
    return [rank for q in range(5) for rank in _interpolation_ranks(count_col, q)[:2]]


def quartile(ranked_col: str, count_col: str, q: int) -> Column:
    """Compute quartile ``q`` by linear interpolation between adjacent ranks."""
    lower, upper, offset = _interpolation_ranks(count_col, q)
    return expr(
        f"(1 - {offset} / 4) * {ranked_col}[{lower}] + {offset} / 4 * {ranked_col}[{upper}]"
    )


def outlier_threshold(
    ranked_col: str, count_col: str, rule: str, is_integral: bool
) -> Column:
    """Compute the inclusive outlier threshold, or null if the group has no outliers.

    ``rule`` is an `OutlierRule` or a SQL expression that evaluates to one. The threshold is twice
    the selected quartile, and applies only if the maximum exceeds the median by at least that
    amount. Integers are compared exactly, regardless of magnitude.
    """
    numeric_type = "decimal(19)" if is_integral else "double"
    maximum, median, base = (
        _quartile_times_four_sql(ranked_col, count_col, q, numeric_type)
        for q in (4, 2, rule)
    )
    if is_integral:
        tolerance = "0"
        threshold = f"try_cast(greatest(ceil({base} / 2), {_MIN_BIGINT}) AS bigint)"
    else:
        tolerance = f"{_ROUNDING_TOLERANCE} * (abs({maximum}) + abs({median}))"
        threshold = f"{base} / 2 - {_ROUNDING_TOLERANCE} * abs({base})"
    return expr(
        f"if({maximum} - {median} >= 2 * {base} - {tolerance}, {threshold}, NULL)"
    )
