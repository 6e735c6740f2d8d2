"""Time series helpers shared by all indicators: price changes, returns and moving averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    rint,
    row_number,
    size,
    try_divide,
    unix_date,
)
from pyspark.sql.types import DoubleType, FloatType

from barmill.functions.frames import window_by_date, expanding_window, whole
from barmill.functions.numbers import finite_or_null
from barmill.schemas import STORED_PRICE

TICKER_KEYS = ("ticker",)
TICKS_PER_UNIT = 10**STORED_PRICE.scale

# A larger move in one bar is usually a split or a bad print; risk measures exclude it.
MAX_PLAUSIBLE_RETURN = 0.25


def with_finite_price(df: DataFrame, price_col: str = "close") -> DataFrame:
    """Replace NaN and infinite prices with null, which the indicators treat as missing."""
    is_floating = isinstance(df.schema[price_col].dataType, DoubleType | FloatType)
    return (
        df.withColumn(price_col, finite_or_null(f"`{price_col}`"))
        if is_floating
        else df
    )


def filter_bars_with_close(prices: DataFrame) -> DataFrame:
    """Return the rows with a finite, non-null close."""
    return with_finite_price(prices).filter(col("close").isNotNull())


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive close."""
    return with_finite_price(prices).filter(col("close") > 0)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1`` as a double; null if either is null or ``base`` is 0."""
    return try_divide(value.cast("double"), base.cast("double")) - 1


def with_series_columns(
    df: DataFrame, price_col: str = "close", keys: Sequence[str] = TICKER_KEYS
) -> DataFrame:
    """Add the shared window columns in one pass over each series; Spark prunes unused ones.

    Adds ``bar_no`` (1-based), ``series_rows``, the ``previous`` price, ``change`` and
    ``daily_return``. A ``STORED_PRICE`` column also gets running totals for ``rolling_tick_sum``.
    """
    window = window_by_date(*keys)
    window_cols = {
        "bar_no": row_number().over(window),
        "series_rows": F.count("*").over(whole(window)),
        "previous": lag(price_col).over(window),
    }
    if is_stored(df, price_col):
        window_cols["ticks_so_far"] = F.sum(coalesce(to_ticks(price_col), lit(0))).over(
            expanding_window(window)
        )
        window_cols["prices_so_far"] = F.count(price_col).over(expanding_window(window))
    price = col(price_col).cast("double")
    prev_price = col("previous").cast("double")
    change_cols = {
        "change": price - prev_price,
        "daily_return": relative_change(price, prev_price),
    }
    return (
        with_finite_price(df, price_col)
        .withColumns(window_cols)
        .withColumns(change_cols)
    )


def is_stored(df: DataFrame, price_col: str) -> bool:
    """Return whether the column has type ``STORED_PRICE``, and so holds a whole number of ticks."""
    return df.schema[price_col].dataType == STORED_PRICE


def to_ticks(price_col: str) -> Column:
    """Convert a stored price to integer ticks (smallest units) for exact sums and comparisons."""
    return rint(col(price_col).cast("double") * TICKS_PER_UNIT).cast("long")


def rolling_tick_sum(length: int, keys: Sequence[str] = TICKER_KEYS) -> Column:
    """Return the exact sum of prices over the last ``length`` rows, in ticks.

    Requires ``with_series_columns``. The sum is the difference of two running totals, so its cost
    does not depend on the window length.
    """
    return col("ticks_so_far") - lag("ticks_so_far", length, 0).over(
        window_by_date(*keys)
    )


def rolling_mean_price(length: int, keys: Sequence[str] = TICKER_KEYS) -> Column:
    """Average the non-null prices in the ``rolling_tick_sum`` window; null if there are none."""
    count = col("prices_so_far") - lag("prices_so_far", length, 0).over(
        window_by_date(*keys)
    )
    return try_divide(rolling_tick_sum(length, keys), count * TICKS_PER_UNIT)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Filter to positive closes and add the series columns, including ``daily_return``."""
    return with_series_columns(filter_positive_closes(prices))


def get_plausible_returns(
    prices: DataFrame, max_abs_return: float = MAX_PLAUSIBLE_RETURN
) -> DataFrame:
    """Filter ``daily_returns`` to rows with an absolute return of at most ``max_abs_return``."""
    return daily_returns(prices).filter(F.abs("daily_return") <= max_abs_return)


def build_return_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect epoch ``days`` and ``returns`` arrays for tickers with at least ``min_returns``.

    Both arrays are collected from the same rows, so they are aligned, but their order is not
    guaranteed. They have one element per date, which bounds their size.
    """
    return (
        returns.dropna(subset=["date", "daily_return"])
        .groupBy("ticker")
        .agg(
            collect_list(unix_date("date")).alias("days"),
            collect_list("daily_return").alias("returns"),
        )
        .filter(size("returns") >= min_returns)
    )


def has_nonzero_return() -> Column:
    """Return whether a ``build_return_vectors`` row contains a non-zero return."""
    return (array_min("returns") != 0) | (array_max("returns") != 0)
