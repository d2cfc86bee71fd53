"""Deterministic sums, ratios and percentages that do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Aggregate to an exact sum of type ``TOTAL_TYPE``, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Aggregate like :func:`total`, but return 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(_cast(numerator, "double"), _cast(denominator, "double"))


def clip(value: Column, limit: float) -> Column:
    """Clamp a non-null ``value`` to the range ``[-limit, limit]``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def percent(numerator: str, denominator: str, digits: int) -> Column:
    """Compute ``numerator / denominator * 100`` from two SQL expressions, rounded half to even to ``digits`` decimals.

    Returns null if ``denominator`` is zero. Decimal division rounds its quotient, which can turn a
    near-tie into an exact tie, so the rounding direction is taken from the exact remainder instead.
    """
    dividend = f"(abs(CAST({numerator} AS DECIMAL(21, 2))) * {10 ** (digits + 2)})"
    divisor = f"abs(CAST({denominator} AS DECIMAL(21, 2)))"
    remainder = f"try_mod({dividend}, {divisor})"
    quotient = (
        f"CAST(try_divide({dividend} - {remainder}, {divisor}) AS DECIMAL(30, 0))"
    )
    should_round_up = f"{remainder} * 2 > {divisor} OR ({remainder} * 2 = {divisor} AND {quotient} % 2 = 1)"
    scale_factor = f"{Decimal(1).scaleb(-digits):f}"
    return F.expr(
        f"({quotient} + int({should_round_up})) * IF(({numerator} < 0) = ({denominator} < 0), {scale_factor}, -{scale_factor})"
    )


def _cast(value: Column | str, sql_type: str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(sql_type)
