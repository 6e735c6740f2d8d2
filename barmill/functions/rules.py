"""Row-level validation rules for bars.

Only the key, close and volume are validated. Zero values and a null volume are allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barmill.functions.numbers import finite_or_null
from barmill.schemas import PRICES


def build_violation_conditions() -> dict[str, Column]:
    """Return the condition for each violation, in reporting order. Null means no violation."""
    close = finite_or_null("close")
    return {
        "null_date": col("date").isNull(),
        "null_ticker": col("ticker").isNull(),
        "null_close": close.isNull(),
        "negative_close": close < 0,
        "negative_volume": col("volume") < 0,
    }


def is_valid_bar() -> Column:
    """Return whether a row has no violations. Supports predicate pushdown and is never null.

    Parquet statistics order -0 below 0, so the lower bound is -0.
    """
    return expr(
        "date IS NOT NULL AND ticker IS NOT NULL"
        " AND close IS NOT NULL AND close >= -0.0D AND close < double('inf')"
        " AND (volume IS NULL OR volume >= 0)"
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules."""
    return bars.filter(is_valid_bar())


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, so missing values have one representation."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICES})
