"""Helpers for parsing, cleaning and rounding numeric columns.

Each function takes a column name or SQL expression. They are applied to many columns in every load,
and a SQL string needs a single JVM call whereas a tree of ``Column`` objects needs hundreds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DecimalType

# Decimal or scientific notation. A plain cast would also accept "NaN", "inf", "5d" and hexadecimal.
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Scale for intermediate rounding. Rounding to it first removes floating-point noise, so that
# 1.00004999999999 is stored the same way as 1.00005.
INTERMEDIATE_DECIMALS = 10

# Spark orders NaN above infinity, so an absolute value below this is finite.
_INFINITY = "double('inf')"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs(double({value})) < {_INFINITY} THEN {value} END")


def parse_double(text: str) -> Column:
    """Parse ``text`` as a double, or return null if it is not numeric. Overflow gives infinity."""
    return when(_is_number(text), expr(f"try_cast({text} AS double)"))


def parse_long(text: str) -> Column:
    """Parse ``text`` as a long using ``to_long``, or return null if it is not numeric."""
    magnitude = f"abs(try_cast({text} AS double))"
    # An extreme exponent, as in 1e-999999999, must not reach decimal arithmetic.
    rounded = when(expr(f"{magnitude} < 0.25"), 0).when(
        expr(f"{magnitude} < 1e19"), to_long(text)
    )
    return when(_is_number(text), rounded)


def to_long(value: str) -> Column:
    """Round half away from zero to a long, preserving all integer digits; null on overflow."""
    return expr(f"try_cast(try_cast({value} AS decimal(20, 0)) AS bigint)")


def round_half_up(value: str, decimals: int) -> Column:
    """Round a double like ``F.round``, using an arithmetic fast path where it is safe."""
    units, is_safe = _round_to_scaled_units(value, decimals)
    return expr(
        f"if({is_safe}, {units} / 1e{decimals} + 0, round({value}, {decimals}))"
    )


def to_decimal(value: str, decimal_type: DecimalType) -> Column:
    """Cast to ``decimal_type``, rounding half away from zero to ten decimals, then to its scale.

    NaN, infinities and out-of-range values become null; use ``overflows`` to detect the last case.
    """
    units, is_safe = _round_to_scaled_units(value, decimal_type.scale)
    fast = f"cast(bigint({units}) AS decimal(13, 0)) * 1e-{decimal_type.scale}BD"
    exact = f"try_cast({value} AS decimal(38, {INTERMEDIATE_DECIMALS}))"
    target = decimal_type.simpleString()
    return expr(
        f"if({is_safe}, try_cast({fast} AS {target}), try_cast({exact} AS {target}))"
    )


def overflows(value: str, decimal_type: DecimalType) -> Column:
    """Return whether a finite value overflows ``decimal_type`` after rounding. Never null."""
    rounding_margin = (10.0**-decimal_type.scale + 10.0**-INTERMEDIATE_DECIMALS) / 2
    limit = 10.0 ** (decimal_type.precision - decimal_type.scale) - rounding_margin
    magnitude = f"abs(double({value}))"
    return expr(
        f"coalesce({magnitude} >= {limit!r}D AND {magnitude} < {_INFINITY}, false)"
    )


def _is_number(text: str) -> Column:
    return expr(f"{text} RLIKE r'{NUMBER_PATTERN}'")


def _round_to_scaled_units(value: str, decimals: int) -> tuple[str, str]:
    """Return SQL that rounds ``value * 10**decimals``, and a predicate for when that is safe.

    Spark rounds a double via its string form, which is slow and only needed near a tie. Below 1e12
    units, the floating-point error of the product is far smaller than the margin around a tie.
    """
    scaled = f"(double({value}) * 1e{decimals})"
    return (
        f"rint({scaled})",
        f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e12",
    )
