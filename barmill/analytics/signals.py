"""Trading signals and backtests based on the mart's indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from barmill.functions.frames import window_by_date
from barmill.functions.text import first_matching_label
from barmill.indicators.metrics import latest_metrics
from barmill.indicators.rsi import RSI_LENGTH, RsiSeed, with_rsi
from barmill.indicators.series import (
    filter_bars_with_close,
    daily_returns,
    filter_positive_closes,
    relative_change,
    rolling_mean_price,
    rolling_tick_sum,
    with_series_columns,
)
from barmill.operators.spells import find_streaks
from barmill.schemas import KEY, METRICS

OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30

# (fast, slow) window sizes of commonly tested crossover strategies.
MOVING_AVERAGE_PAIRS = ((7, 30), (10, 50), (20, 100), (50, 200))


def _classify_rsi_zone(rsi: Column) -> Column:
    return first_matching_label(
        {"overbought": rsi > OVERBOUGHT_THRESHOLD, "oversold": rsi < OVERSOLD_THRESHOLD}
    )


def _with_rsi_after_warmup(bars: DataFrame) -> DataFrame:
    """Add ``rsi``, which is null until a ticker has ``RSI_LENGTH`` price changes."""
    rsi_after_warmup = when(col("bar_no") > RSI_LENGTH, col("rsi"))
    return with_rsi(with_series_columns(bars), {"rsi": RsiSeed.RECURSIVE}).withColumn(
        "rsi", rsi_after_warmup
    )


def _compare_moving_averages(fast: int, slow: int) -> Column:
    """Return an integer with the exact sign of fast MA minus slow MA; null until both windows fill."""
    return when(
        col("bar_no") >= slow,
        rolling_tick_sum(fast) * slow - rolling_tick_sum(slow) * fast,
    )


def screen_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listed ticker's latest metrics, RSI zone and drawdown from its 52-week high."""
    in_last_year = datediff("last_date", "date") < 365
    latest = latest_metrics(prices, year_high=F.max(when(in_last_year, col("close"))))
    rsi = col("rsi14")
    year_high = col("year_high")
    zone = coalesce(_classify_rsi_zone(rsi), when(rsi.isNotNull(), "neutral"))
    drawdown = when(year_high > 0, 0 - relative_change(col("close"), year_high))
    return listings.join(latest, "ticker", "left").select(
        "ticker",
        "company",
        "sector",
        "date",
        "close",
        *METRICS,
        zone.alias("rsi_zone"),
        year_high,
        drawdown.alias("below_high"),
    )


def find_crossovers(prices: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Find bars where the fast moving average crosses the slow one. Equality is not a crossover."""
    moving_averages = {
        f"ma{window_size}": rolling_mean_price(window_size)
        for window_size in (fast, slow)
    }
    return (
        with_series_columns(filter_bars_with_close(prices))
        .withColumns({"lead": _compare_moving_averages(fast, slow), **moving_averages})
        .filter(col("lead") != 0)
        .withColumn("direction", when(col("lead") > 0, "up").otherwise("down"))
        .withColumn("last_direction", lag("direction").over(window_by_date("ticker")))
        .filter(col("direction") != col("last_direction"))
        .select(*KEY, "direction", "close", *moving_averages)
    )


def backtest(
    prices: DataFrame, ma_pairs: Sequence[tuple[int, int]] = MOVING_AVERAGE_PAIRS
) -> DataFrame:
    """Backtest a crossover strategy for each ticker and moving-average pair.

    The strategy is long when the fast average was above the slow one on the previous bar. There are
    no transaction costs, short positions or split adjustments. Pairs stay in separate columns until
    the last step, so adding more does not duplicate or reshuffle the bars.
    """
    ticker_window = window_by_date("ticker")
    close = col("close").cast("double")
    buy_and_hold_growth = max_by(close, "date") / min_by(close, "date")
    signals, positions, strategy_results = {}, {}, []
    for fast, slow in ma_pairs:
        signal_col, position_col, prev_position_col = (
            f"{prefix}_{fast}_{slow}" for prefix in ("signal", "held", "was")
        )
        signals[signal_col] = coalesce(
            _compare_moving_averages(fast, slow) > 0, lit(False)
        )
        positions[position_col] = lag(signal_col, 1, False).over(ticker_window)
        positions[prev_position_col] = lag(signal_col, 2, False).over(ticker_window)
        strategy_results.append(
            struct(
                lit(fast).alias("fast"),
                lit(slow).alias("slow"),
                product(expr(f"if({position_col}, growth, 1)")).alias(
                    "strategy_growth"
                ),
                buy_and_hold_growth.alias("hold_growth"),
                count_if(position_col).cast("int").alias("held_bars"),
                count_if(col(position_col) & ~col(prev_position_col))
                .cast("int")
                .alias("entries"),
            )
        )
    return (
        daily_returns(prices)
        .withColumns({"growth": close / col("previous").cast("double"), **signals})
        .withColumns(positions)
        .groupBy("ticker")
        .agg(array(*strategy_results).alias("rules"))
        .select("ticker", inline("rules"))
    )


def find_rsi_episodes(prices: DataFrame) -> DataFrame:
    """Find streaks of overbought or oversold bars and the most extreme RSI in each."""
    bars_with_zone = _with_rsi_after_warmup(filter_bars_with_close(prices)).withColumn(
        "zone", _classify_rsi_zone(col("rsi"))
    )
    extreme_rsi = when(col("zone") == "overbought", F.max("rsi")).otherwise(
        F.min("rsi")
    )
    return find_streaks(bars_with_zone, ["ticker"], "zone", extreme_rsi=extreme_rsi)


def compute_forward_returns_by_rsi(
    prices: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarise forward returns by ten-point RSI band for each of ``horizons``, given in bars."""
    close = col("close").cast("double")
    future_closes = {
        f"later{horizon}": lead(close, horizon).over(window_by_date("ticker"))
        for horizon in horizons
    }
    forward_returns = (
        struct(
            lit(horizon).alias("horizon"),
            relative_change(col(f"later{horizon}"), close).alias("forward"),
        )
        for horizon in horizons
    )
    band = least(floor(col("rsi") / 10) * 10, lit(90)).cast("int")
    return (
        _with_rsi_after_warmup(
            filter_positive_closes(prices).withColumns(future_closes)
        )
        .filter(col("rsi").isNotNull())
        .select(band.alias("rsi_band"), inline(array(*forward_returns)))
        .filter(col("forward").isNotNull())
        .groupBy("rsi_band", "horizon")
        .agg(
            count("*").alias("observations"),
            avg("forward").alias("mean_return"),
            avg((col("forward") > 0).cast("int")).alias("up_share"),
        )
    )
