"""Tests for indicators on worked examples, edge cases and multi-decade price histories."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import rand

from barmill.indicators import extended, hindsight
from barmill.indicators.metrics import (
    MetricSettings,
    compute_metrics,
    latest_metrics,
    with_metrics,
)
from barmill.indicators.queries import compute_indicators
from barmill.indicators.rsi import RsiSeed, with_rsi
from barmill.indicators.series import with_series_columns
from barmill.schemas import METRIC_COLUMNS
from tests.helpers import (
    assert_same_rows,
    make_bar,
    bars,
    collect_column,
    physical_plan,
    make_price_rows,
    records,
    make_prices_df,
    write_tables,
)

EXAMPLE_CLOSES = [
    100,
    102,
    101,
    105,
    104,
    104,
    108,
    107,
    110,
    106,
    109,
    112,
    111,
    115,
    113,
    118,
]


@pytest.fixture(scope="module")
def decades():
    """Return 100 years of closing prices, including an eight-year flat period."""
    steps = np.random.default_rng(3).normal(0, 1, 25_000)
    steps[4_000:6_000] = 0
    return pd.Series(np.round(1_000 + np.cumsum(steps), 4))


def smoothed_rsi(closes, length):
    changes = closes.diff()
    avg_gain, avg_abs_change = (
        series.ewm(alpha=1 / length, adjust=False).mean()
        for series in (changes.clip(0), changes.abs())
    )
    return 100 * avg_gain / avg_abs_change


def test_metrics_match_worked_example(spark):
    rows = records(compute_metrics(make_prices_df(spark, AAA=EXAMPLE_CLOSES)), "date")
    metrics = [[row[name] for name in METRIC_COLUMNS[3:]] for row in rows]
    assert metrics[0] == [100, 100, None, None, None]
    assert metrics[1] == pytest.approx([101, 101, 100, 0.02, None])
    assert metrics[7] == pytest.approx(
        [104.4286, 103.875, 90.8177, -0.0093, 0.0225], abs=5e-5
    )
    assert metrics[15] == pytest.approx(
        [112, 107.8125, 81.0122, 0.0442, 0.0255], abs=5e-5
    )


@pytest.mark.parametrize(
    ("seed", "last_three"),
    [
        (RsiSeed.RECURSIVE, [83.0022, 77.8214, 81.0122]),
        (RsiSeed.ADJUSTED, [None, 67.8740, 74.1632]),
        (RsiSeed.WILDER, [None, 69.6970, 73.9479]),
    ],
)
def test_rsi_seed_methods(spark, seed, last_three):
    metrics = with_metrics(
        make_prices_df(spark, AAA=EXAMPLE_CLOSES), MetricSettings(rsi_seed=seed)
    )
    assert collect_column(metrics, "rsi14")[-3:] == pytest.approx(last_three, abs=5e-5)


def test_metrics_on_edge_case_series(spark):
    prices = make_prices_df(
        spark,
        FLAT=[50] * 16,
        RISING=range(1, 17),
        FALLING=range(16, 0, -1),
        SHORT=range(1, 15),
        ZEROS=[10, 0, 0, 5, 10],
    )
    rows = records(compute_metrics(prices), "date")

    def get_values(ticker, column):
        return [row[column] for row in rows if row["ticker"] == ticker]

    assert (
        set(get_values("FLAT", "rsi14")) == set(get_values("SHORT", "rsi14")) == {None}
    )
    assert get_values("FLAT", "volatility")[-1] == 0
    assert (get_values("RISING", "rsi14")[-1], get_values("FALLING", "rsi14")[-1]) == (
        100,
        0,
    )
    assert get_values("ZEROS", "daily_return") == [None, -1, None, None, 1]
    assert get_values("ZEROS", "volatility") == pytest.approx(
        [None] * 4 + [math.sqrt(2)]
    )


def test_null_prices_are_skipped_not_filled(spark):
    prices = make_prices_df(spark, AAA=[None, 10, 12, None, 20, 19])
    metrics = with_metrics(prices, MetricSettings(average_lengths=(2,), rsi_length=2))
    assert collect_column(metrics, "ma2") == [None, 10, 11, 12, 20, 19.5]
    assert collect_column(metrics, "daily_return") == pytest.approx(
        [None, None, 0.2, None, None, -0.05]
    )
    assert collect_column(metrics, "rsi2") == pytest.approx(
        [None, None, 100, 100, 100, 200 / 3]
    )


def test_extreme_close_has_no_effect_outside_window_frame(spark):
    batch = bars(
        spark, make_bar(0, close=1e17), *(make_bar(n, close=0.25) for n in range(1, 40))
    )
    last_row = records(compute_metrics(batch), "date")[-1]
    assert (last_row["ma7"], last_row["ma30"], last_row["volatility"]) == (
        0.25,
        0.25,
        0,
    )


def test_lengths_below_two_are_rejected():
    with pytest.raises(ValueError, match="at least 2"):
        MetricSettings(rsi_length=1)


@pytest.mark.parametrize("length", [9, 14, 200])
def test_rsi_matches_recurrence_over_long_history(spark, decades, length):
    rsi = with_rsi(
        with_series_columns(make_prices_df(spark, AAA=decades)),
        {"rsi": RsiSeed.RECURSIVE},
        length,
    )
    np.testing.assert_allclose(
        collect_column(rsi, "rsi")[1:], smoothed_rsi(decades, length)[1:], atol=1e-9
    )


def test_macd_matches_recurrence_over_long_history(spark, decades):
    fast, slow = (decades.ewm(span=span, adjust=False).mean() for span in (12, 26))
    signal = collect_column(
        extended.macd(make_prices_df(spark, AAA=decades)), "macd_signal"
    )
    np.testing.assert_allclose(
        signal, (fast - slow).ewm(span=9, adjust=False).mean(), atol=1e-9
    )


def test_published_metrics_restart_in_each_window_over_long_history(spark, decades):
    published = collect_column(
        hindsight.compute_as_published_metrics(make_prices_df(spark, AAA=decades)),
        "rsi14",
    )
    window_ends = range(60, len(decades), 37)
    expected = [
        smoothed_rsi(decades[end - 60 : end + 1], 14).iloc[-1] for end in window_ends
    ]
    np.testing.assert_allclose(
        np.array(published, float)[window_ends], expected, atol=1e-9
    )


def test_latest_metrics_match_last_row_of_full_history(spark, decades):
    prices = make_prices_df(
        spark,
        LONG=decades,
        WORKED=EXAMPLE_CLOSES,
        SHORT=EXAMPLE_CLOSES[:14],
        ONE=[5, None],
    )
    latest = latest_metrics(prices).select(*METRIC_COLUMNS)
    last_rows = compute_metrics(prices).join(latest, ["date", "ticker"], "left_semi")
    assert collect_column(latest_metrics(prices), "bars") == [25_000, 1, 14, 16]
    assert_same_rows(latest.toArrow(), last_rows.toArrow())


def test_metrics_are_independent_of_row_order_and_other_tickers(spark):
    expected = compute_metrics(make_prices_df(spark, AAA=EXAMPLE_CLOSES))
    shuffled_prices = (
        make_prices_df(spark, AAA=EXAMPLE_CLOSES, aaa=EXAMPLE_CLOSES[::-1])
        .orderBy(rand(1))
        .repartition(5)
    )
    assert records(compute_metrics(shuffled_prices), "ticker", "date")[:16] == records(
        expected, "date"
    )


def test_resample_rejects_unknown_periods(spark):
    with pytest.raises(ValueError, match="fortnight"):
        extended.resample(make_prices_df(spark), ["fortnight"])


def test_metrics_plan_shuffles_three_columns_once_without_python_udfs(spark, tmp_path):
    input_dir = write_tables(tmp_path, stock_prices=make_price_rows(AAA=EXAMPLE_CLOSES))
    plan = physical_plan(compute_indicators(spark, input_dir))
    assert plan.count("Exchange") == 1
    assert plan.count("- Window") == 4
    assert "ReadSchema: struct<date:date,ticker:string,close:decimal(12,4)>" in plan
    assert not re.search("Python|Pandas|Arrow", plan)
