"""Tests that approximate results stay within their error bounds of the exact results."""

import numpy as np
import pytest

from barmill.analytics.comovement import find_similar_pairs
from barmill.analytics.market import estimate_return_quantiles
from barmill.analytics.queries import approx_return_quantiles, similar_tickers
from barmill.indicators.series import daily_returns
from barmill.quality import profile
from barmill.schemas import PRICES
from barmill.sources.tables import read_table
from tests.helpers import (
    closes_from_returns,
    records,
    returns_by_ticker,
    make_prices_df,
)


@pytest.fixture(scope="module")
def wide_feed(spark):
    """Build a feed whose cardinality exceeds every sketch; tickers 1-12 have 0.1%-1.2% of rows."""
    return spark.range(0, 400_000, numPartitions=8).selectExpr(
        "make_timestamp_ntz(2026, 6, int(1 + id % 3), 0, 0, 0) AS fetched_at",
        "date_add(date '2026-01-01', int(id % 7)) AS date",
        "string(if(id % 1000 < 78, floor(sqrt(2 * (id % 1000) + 0.25) + 0.5), id % 90000)) ticker",
        *(f"double(hash(id, '{name}') % 50000) AS {name}" for name in PRICES),
        "id AS volume",
    )


def assert_near_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_near_rank(value, values, quantile, relative_error):
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    margin = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(values) <= max_rank + margin
    )


def check_profiles(feed_df):
    pdf = feed_df.toArrow().to_pandas()
    pdf["day"] = pdf["fetched_at"].dt.date

    valid_pdf = pdf.dropna(subset=["date", "ticker"])
    daily_estimates = records(profile.estimate_distinct_keys(feed_df))
    assert sorted(row["fetch_day"] for row in daily_estimates) == sorted(
        set(valid_pdf["day"])
    )
    for row in daily_estimates:
        day_pdf = valid_pdf[valid_pdf.day == row["fetch_day"]]
        cumulative_pdf = valid_pdf[valid_pdf.day <= row["fetch_day"]]
        assert row["row_count"] == len(day_pdf)
        assert_near_count(row["day_tickers"], day_pdf["ticker"].nunique())
        assert_near_count(
            row["day_keys"], len(day_pdf.drop_duplicates(["date", "ticker"]))
        )
        assert_near_count(
            row["keys_so_far"], len(cumulative_pdf.drop_duplicates(["date", "ticker"]))
        )

    counts = pdf["ticker"].value_counts()
    heavy_hitters = {
        row["ticker"]: row for row in records(profile.find_frequent_tickers(feed_df))
    }
    assert set(counts.index[counts >= 0.004 * counts.sum()]) <= set(heavy_hitters)
    for ticker, row in heavy_hitters.items():
        assert row["total_rows"] == counts.sum()
        assert (
            abs(row["estimated_rows"] - counts[ticker])
            <= 0.002 * counts.sum()
            <= counts[ticker]
        )

    column_profiles = records(profile.profile_values(feed_df))
    assert len(column_profiles) == 6 * pdf["day"].nunique()
    for row in column_profiles:
        values = pdf.loc[pdf.day == row["fetch_day"], row["column_name"]].to_numpy(
            float
        )
        finite = values[np.isfinite(values)]
        assert (row["missing"], row["present"]) == (
            len(values) - len(finite),
            len(finite),
        )
        assert_near_count(row["distinct_values"], len(set(finite)))
        if len(finite):
            assert (row["min_value"], row["max_value"]) == (finite.min(), finite.max())
            assert_near_rank(row["median_value"], finite, 0.5, 0.01)
        else:
            assert (row["median_value"], row["distinct_values"]) == (None, 0)


def test_feed_profiles(spark, data_dir):
    check_profiles(read_table(spark, data_dir, "bar_feed"))


def test_feed_profiles_beyond_sketch_capacity(wide_feed):
    check_profiles(wide_feed)


def check_quantiles(daily_quantiles, returns):
    assert sorted(row["date"] for row in daily_quantiles) == sorted(returns)
    for row in daily_quantiles:
        assert row["returns"] == len(returns[row["date"]])
        for percent in (1, 5, 50, 95, 99):
            assert_near_rank(
                row[f"p{percent:02d}"], returns[row["date"]], percent / 100, 0.001
            )


def test_return_quantiles(spark, data_dir, duck):
    daily_rows = returns_by_ticker(duck, limit=np.inf).iterrows()
    returns = {date: row.dropna().to_numpy() for date, row in daily_rows}
    check_quantiles(records(approx_return_quantiles(spark, data_dir)), returns)


def test_return_quantiles_beyond_sketch_capacity(spark):
    prices_df = spark.range(120_000).selectExpr(
        "date_add(date '2026-01-01', int(id % 2)) AS date",
        "string(id div 2) AS ticker",
        "cast(1 + pmod(hash(id), 9999) AS decimal(12, 4)) AS close",
    )
    (row,) = records(estimate_return_quantiles(prices_df))
    returns = daily_returns(prices_df).dropna().toArrow()["daily_return"].to_numpy()
    check_quantiles([row], {row["date"]: returns})


def check_pairs(pair_rows, returns):
    vectors = returns.loc[
        :, (returns.count() >= 60) & returns.abs().gt(0).any()
    ].fillna(0)
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=0)
    cosines = np.triu(unit_vectors.T @ unit_vectors, 1)
    tickers = vectors.columns
    expected = {
        (tickers[i], tickers[j]): cosines[i, j]
        for i, j in zip(*np.nonzero(cosines >= 0.85))
    }
    actual = {
        (row["ticker_a"], row["ticker_b"]): row["similarity"] for row in pair_rows
    }
    assert len(actual) == len(pair_rows) >= int(0.9 * len(expected))
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-9)


def test_similar_tickers(spark, data_dir, duck):
    returns = returns_by_ticker(duck)
    returns_2026 = returns.loc[[date.year == 2026 for date in returns.index]]
    check_pairs(records(similar_tickers(spark, data_dir)), returns_2026)


def test_similar_pairs_near_threshold_and_with_many_duplicates(spark):
    rng = np.random.default_rng(5)
    factors = rng.normal(0, 0.01, (100, 70))
    returns = [
        factor + rng.normal(0, 0.004, 70) for factor in factors for _ in range(2)
    ]
    returns += [factors[0]] * 100
    closes = {f"T{i}": closes_from_returns(series) for i, series in enumerate(returns)}
    returns_df = daily_returns(make_prices_df(spark, **closes))
    returns_pdf = (
        returns_df.toArrow()
        .to_pandas()
        .pivot(index="date", columns="ticker", values="daily_return")
    )
    pair_rows = records(find_similar_pairs(returns_df, block_tickers=30))
    check_pairs(pair_rows, returns_pdf)
    noisy_tickers = {f"T{i}" for i in range(200)}
    noisy_pairs = [
        row for row in pair_rows if {row["ticker_a"], row["ticker_b"]} <= noisy_tickers
    ]
    check_pairs(noisy_pairs, returns_pdf[sorted(noisy_tickers)])
