"""Rounding that is stable under floating-point noise, and strict number parsing.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last digits of a floating-point sum depend on summation order, which varies with
# partitioning. Values are therefore compared at this precision.
DECIMAL_PLACES = 9
SMALLEST_POSITIVE = 1e-9

# The smallest double above 1. It shifts exact halves away from zero, so ``rint`` rounds half up.
_ROUNDING_CORRECTION = "1.0000000000000002D"


def round_half_up(value: str, places: int = DECIMAL_PLACES) -> Column:
    """Round half up to nine decimal places and then to ``places``.

    The first step removes floating-point error, so 3.1249999999999996 is treated as 3.125. Unlike
    the built-in ``round``, this uses only double arithmetic, which matters when ranking billions
    of pairs.
    """
    if not 0 <= places <= DECIMAL_PLACES:
        raise ValueError(f"places must be from 0 to {DECIMAL_PLACES}, got {places}")
    scaled_sql = f"rint(({value}) * 1e{DECIMAL_PLACES} * {_ROUNDING_CORRECTION})"
    if places < DECIMAL_PLACES:
        scaled_sql = (
            f"rint({scaled_sql} / 1e{DECIMAL_PLACES - places} * {_ROUNDING_CORRECTION})"
        )
    return F.expr(f"{scaled_sql} / 1e{places} + 0D")


def finite_or_null(value: str) -> Column:
    """Cast the value to double, returning null for NaN and infinities."""
    return F.expr(f"IF(abs(double({value})) < double('inf'), double({value}), NULL)")


def parse_bigint(text: Column | str) -> Column:
    """Parse ASCII digits as a bigint, returning null for any other text or on overflow."""
    return _cast_if_matches(text, r"[0-9]+", "bigint")


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional fraction as a double; signs, exponents and words yield null."""
    return _cast_if_matches(text, r"[0-9]+(?:\.[0-9]+)?", "double")


def parse_digits(text: Column | str, min_digits: int, max_digits: int) -> Column:
    """Parse ``min_digits`` to ``max_digits`` ASCII digits as an int; other text yields null."""
    return _cast_if_matches(text, f"[0-9]{{{min_digits},{max_digits}}}", "int")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, rf"\A{pattern}\z", 0).try_cast(data_type)
