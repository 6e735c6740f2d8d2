"""Analytics entry points that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.analytics import comovement, corporate, market, portfolios, signals
from barmill.indicators.series import get_plausible_returns
from barmill.sources.tables import read_histories, read_table, read_tables


def _read_histories_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return read_histories(spark, data_dir), read_table(spark, data_dir, table_name)


def latest_metrics_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock screen with each listed ticker's latest metrics, RSI zone and 52-week high."""
    return signals.screen_tickers(
        *_read_histories_and_table(spark, data_dir, "listings")
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 7-bar and 30-bar moving averages cross."""
    return signals.find_crossovers(read_histories(spark, data_dir))


def crossover_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four moving-average crossover strategies per ticker against buy-and-hold."""
    return signals.backtest(read_histories(spark, data_dir))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's overbought and oversold episodes."""
    return signals.find_rsi_episodes(read_histories(spark, data_dir))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 1-, 5- and 20-bar forward returns by RSI band."""
    return signals.compute_forward_returns_by_rsi(read_histories(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.get_top_movers(read_histories(spark, data_dir))


def volatility_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by 30-bar volatility for each day."""
    return market.rank_by_volatility(read_histories(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles across all tickers for tail-risk monitoring."""
    return market.estimate_return_quantiles(read_histories(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily advancers, decliners and advance-decline line."""
    return market.compute_market_breadth(
        *_read_histories_and_table(spark, data_dir, "listings")
    )


def sector_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly returns and turnover by sector and market, with subtotals."""
    return market.compute_monthly_rollup(
        *_read_histories_and_table(spark, data_dir, "listings")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market-cap-weighted index per sector."""
    return market.compute_value_weighted_index(
        *_read_histories_and_table(spark, data_dir, "listings")
    )


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split- and dividend-adjusted returns and a total return index."""
    prices, actions = read_tables(spark, data_dir, "stock_prices", "corporate_actions")
    return corporate.total_returns(prices, actions)


def restate_adjusted_closes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Back-adjust closes for splits and dividends, and flag stale stored adjusted closes.

    If ``as_of`` is given, actions with a later ex-date are excluded.
    """
    prices, actions = read_tables(spark, data_dir, "stock_prices", "corporate_actions")
    return corporate.adjusted_closes(prices, actions, as_of)


def resolve_ticker_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve current symbols and count the bars still stored under each former symbol."""
    changes, prices = read_tables(spark, data_dir, "ticker_changes", "stock_prices")
    return corporate.resolve_symbols_with_bar_counts(changes, prices)


def stitch_renamed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap stored bars to current symbols so that indicators are continuous across renames."""
    changes, prices = read_tables(spark, data_dir, "ticker_changes", "stock_prices")
    return corporate.merge_renamed_histories(changes, prices)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations for ticker pairs that share a watchlist."""
    prices, requests = _read_histories_and_table(spark, data_dir, "run_requests")
    return comovement.compute_watchlist_correlations(prices, requests)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist tickers that are linked by correlation, directly or transitively."""
    prices, requests = _read_histories_and_table(spark, data_dir, "run_requests")
    return comovement.find_correlated_groups(prices, requests)


def similar_tickers(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Search all tickers for pairs whose returns in ``year`` have high cosine similarity."""
    returns = get_plausible_returns(read_histories(spark, data_dir))
    return comovement.find_similar_pairs(returns.filter(F.year("date") == year))


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 95% value at risk, expected shortfall and breaches for each run's watchlist."""
    requests = read_table(spark, data_dir, "run_requests")
    return portfolios.value_at_risk(requests, total_return_index(spark, data_dir))
