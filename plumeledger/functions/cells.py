"""Parsers that convert the raw string columns of any extract to typed values.

Each function takes the name of a string column and never raises on malformed input: unparseable
values become null. Spark's casts accept more than the extracts allow (tabs, non-ASCII digits), so
each cast is guarded by a regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeledger.config import MISSING_TOKENS
from plumeledger.functions.quoting import identifier, literal

_SIGN = r"\A *+[+-]?+"
_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
_END = r" *+\z"

_INTEGER = rf"{_SIGN}[0-9]++{_END}"
_ZERO = rf"{_SIGN}(?![0.]*+[1-9]){_DIGITS}(?:[eE][+-]?+[0-9]++)?+{_END}"
# Casting a value such as 1e-9999999 to decimal takes seconds, so exclude long exponents before the cast.
_NON_ZERO = rf"{_SIGN}(?=[0.]*+[1-9]){_DIGITS}(?:[eE][+-]?+0*[0-9]{{1,4}})?+{_END}"
_UNDERFLOW = rf"{_SIGN}(?=[0.]*+[1-9]){_DIGITS}[eE]-[0-9]++{_END}"
# At most 19 significant digits, the precision of a 64-bit integer.
_WITHIN_PRECISION = rf"{_SIGN}0*+[0-9]{{0,19}}+0*+(?![0-9])"


def text(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the value unchanged, or null if it is one of the ``missing`` tokens."""
    return F.expr(_text_sql(name, missing))


def text_columns(*names: str) -> list[Column]:
    """Apply :func:`text` to several columns, preserving their names."""
    return [F.expr(f"{_text_sql(name)} AS {identifier(name)}") for name in names]


def quantity(name: str) -> Column:
    """Parse tonnes as ``decimal(18,2)``, rounding half away from zero. Returns null on overflow."""
    return _parse_quantity(name, reads_as_zero=f"{_ZERO}|{_UNDERFLOW}")


def emitted_quantity(name: str) -> Column:
    """Parse like :func:`quantity`, but return null for an exact zero. Trace amounts such as 0.004 become 0.00."""
    return _parse_quantity(name, reads_as_zero=_UNDERFLOW)


def unrounded_quantity(name: str) -> Column:
    """Parse the value as an unrounded double. Returns null wherever :func:`quantity` does."""
    return F.when(
        quantity(name).isNotNull(), F.col(identifier(name)).try_cast("double")
    )


def year(name: str) -> Column:
    """Parse a year in the 16-bit range as an int. ``2019.0`` is valid; ``2019.5`` and ``FY2019`` are not."""
    return F.expr(f"CAST({_integer_sql(name, 'SMALLINT')} AS INT)")


def registry_id(name: str) -> Column:
    """Parse a 64-bit integer id. The registry uses 0 as a sentinel for "no id", so 0 becomes null."""
    return F.expr(
        f"CASE WHEN NOT {identifier(name)} RLIKE r'{_ZERO}' THEN {_integer_sql(name, 'BIGINT')} END"
    )


def flag(name: str) -> Column:
    """Return true if the value is ``true`` (case-insensitive), otherwise false."""
    return F.expr(f"lower({identifier(name)}) <=> 'true'")


def _text_sql(name: str, missing: Sequence[str] = MISSING_TOKENS) -> str:
    column = identifier(name)
    return f"CASE WHEN {column} NOT IN ({', '.join(map(literal, missing))}) THEN {column} END"


def _parse_quantity(name: str, reads_as_zero: str) -> Column:
    column = identifier(name)
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_NON_ZERO}' THEN try_cast({column} AS DECIMAL(18, 2))
                 WHEN {column} RLIKE r'{reads_as_zero}' THEN CAST(0 AS DECIMAL(18, 2))
            END"""
    )


def _integer_sql(name: str, sql_type: str) -> str:
    column = identifier(name)
    decimal_expr = f"try_cast({column} AS DECIMAL(38, 19))"
    return f"""CASE WHEN {column} RLIKE r'{_INTEGER}' THEN try_cast({column} AS {sql_type})
                    WHEN {column} RLIKE r'{_ZERO}' THEN CAST(0 AS {sql_type})
                    WHEN {column} RLIKE r'{_NON_ZERO}' AND replace({column}, '.') RLIKE r'{_WITHIN_PRECISION}'
                         AND {decimal_expr} <> 0 AND {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {sql_type})
               END"""
