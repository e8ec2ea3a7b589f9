"""Numeric helpers shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, signum, try_divide

from cohortlens.functions.names import quoted

MAX_LONG = 2**63 - 1


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 × numerator / denominator without rounding, or null if ``denominator`` is 0 or null."""
    return try_divide(100 * numerator.cast("double"), denominator.cast("double"))


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38, 0)``, so that count-weighted sums stay exact and cannot overflow."""
    return value.cast("decimal(38, 0)")


def to_clamped_long(value: Column) -> Column:
    """Cast a ``to_wide_decimal`` value to long, clamping to ±``MAX_LONG`` on overflow."""
    return coalesce(value.try_cast("long"), signum(value).cast("long") * MAX_LONG)


def total(
    column: str, within: Sequence[str] | None = None, along: str | None = None
) -> Column:
    """Sum an integer ``column``, saturating at ±``MAX_LONG`` instead of overflowing.

    Returns an aggregate by default. With ``within``, returns a window sum partitioned by those columns, which is a
    running total if ``along`` names a column to order by. One page with extreme point values must not fail a job, so
    the high and low 32 bits are summed separately. This is as exact as a decimal sum and as fast as a plain one.
    """
    value_sql = f"bigint({quoted(column)})"
    over_clause = _build_over_clause(within, along)
    low_sum = f"(sum({value_sql} & {2**32 - 1}) {over_clause})"
    high_sum = (
        f"(sum(shiftright({value_sql}, 32)) {over_clause} + shiftright({low_sum}, 32))"
    )
    return expr(
        f"CASE WHEN {high_sum} >= {2**31} THEN {MAX_LONG} WHEN {high_sum} < {-(2**31)} THEN {-MAX_LONG} "
        f"ELSE shiftleft({high_sum}, 32) | ({low_sum} & {2**32 - 1}) END"
    )


def count_total(
    column: str, within: Sequence[str] | None = None, along: str | None = None
) -> Column:
    """Sum a column of row counts. Like ``total``, but without the overflow handling, which counts don't need."""
    return expr(f"sum({quoted(column)}) {_build_over_clause(within, along)}")


def _build_over_clause(within: Sequence[str] | None, along: str | None) -> str:
    if within is None:
        return ""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, within))}" if within else ""
    )
    order_clause = f"ORDER BY {quoted(along)} ROWS UNBOUNDED PRECEDING" if along else ""
    return f"OVER ({partition_clause} {order_clause})"
