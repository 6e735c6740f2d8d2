"""Entry points that run the models on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.models import anomalies, clusters, factor, forecasts, garch, regimes
from barmill.sources.tables import read_histories, read_table, read_tables

SCORING_START_DATE = date(2026, 1, 1)


def predict_direction(
    spark: SparkSession, data_dir: str, split_date: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of a higher next close from ``split_date`` on, training on earlier data."""
    return forecasts.predict_up_probabilities(
        read_histories(spark, data_dir), split_date
    )


def forecast_volatility(
    spark: SparkSession, data_dir: str, split_date: date = SCORING_START_DATE
) -> DataFrame:
    """Forecast the next ten bars' volatility from ``split_date`` on, training on earlier data."""
    return forecasts.predict_volatility(read_histories(spark, data_dir), split_date)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per ticker and forecast the next bar's volatility."""
    return garch.fit_garch(read_histories(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the leading common factor of all returns."""
    return factor.compute_leading_factor(read_histories(spark, data_dir))


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into six clusters by return, risk and trading activity."""
    features = clusters.compute_ticker_features(read_histories(spark, data_dir))
    return clusters.with_clusters(features)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market's trading days as calm or turbulent."""
    prices = read_histories(spark, data_dir)
    listings = read_table(spark, data_dir, "listings")
    return regimes.with_regimes(regimes.daily_market_stats(prices, listings))


def anomalous_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's bars for anomalies against the stored price history."""
    return anomalies.score_bars(
        *read_tables(spark, data_dir, "stock_prices", "bar_feed")
    )
