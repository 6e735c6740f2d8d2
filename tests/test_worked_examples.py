"""Edge-case query tests on small inputs with hand-calculated expected results."""

import math
import os
from datetime import date
from decimal import Decimal

import pytest

from barmill.analytics.comovement import compute_watchlist_correlations
from barmill.indicators.metrics import compute_metrics, with_metrics
from barmill.jobs import discover_queries
from barmill.schemas import RUN_REQUESTS
from barmill.storage.dataset import Dataset
from barmill.warehouse.specs import ConstraintError
from tests.helpers import (
    make_bar,
    bars,
    day,
    make_df,
    make_price_rows,
    records,
    make_prices_df,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns selected columns as sorted tuples, rounded to six decimals."""

    def normalize_value(value):
        return round(float(value), 6) if isinstance(value, float | Decimal) else value

    def run_query(query_name, columns, *args, **tables):
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, **tables), *args
        )
        sorted_rows = records(result_df.select(*columns.split()), *columns.split())
        return [tuple(map(normalize_value, row.values())) for row in sorted_rows]

    return run_query


def make_listings(*tickers, **columns):
    return [{"ticker": ticker, "market": "QX", **columns} for ticker in tickers]


def make_calendar(*day_offsets):
    return [("QX", day(offset)) for offset in day_offsets]


def test_corporate_action_after_last_bar_restates_closes_but_not_returns(answer):
    actions = [(1, "A", day(5), "split", 2.0), (2, "B", day(5), "dividend", 10.0)]
    tables = {
        "stock_prices": make_price_rows(A=[100, 100], B=[100]),
        "corporate_actions": actions,
    }
    restated = answer("restate_adjusted_closes", "ticker restated stale", **tables)
    assert restated == [("A", 50, True), ("A", 50, True), ("B", 90, True)]
    before_ex_date = answer(
        "restate_adjusted_closes", "restated stale", day(4), **tables
    )
    assert before_ex_date == [(100, False)] * 3
    assert answer("total_return_index", "index_level", **tables) == [(100,)] * 3


def test_reconciliation_compares_latest_valid_deliveries_at_storage_precision(answer):
    feed = [make_bar(0, close=9.0, run_id=1), make_bar(0, close=10.00004, run_id=2)]
    feed += [make_bar(1, close=10.00005, run_id=1), make_bar(1, close=-1.0, run_id=2)]
    files = [(1, "AAA", None, None, f"Date,Close\n{day(0)},10\n{day(1)},10")]
    tables = {"bar_feed": feed, "vendor_files": files, "listings": make_listings("AAA")}
    mismatches = answer(
        "reconcile_feeds", "date vendor_close json_close feed_close", **tables
    )
    assert mismatches == [(day(1), 10, None, 10.0001)]


def test_renamed_history_prefers_latest_ticker_on_overlapping_dates(answer):
    changes = [
        (1, "A", "B", None),
        (2, "B", "C", None),
        (3, "X", "Y", None),
        (4, "Y", "X", None),
    ]
    tables = {
        "ticker_changes": changes,
        "stock_prices": make_price_rows(A=[1, 2], B=[3], X=[4]),
    }
    merged_history = answer(
        "stitch_renamed_history", "ticker date stored_as close", **tables
    )
    assert merged_history == [
        ("C", day(0), "B", 3),
        ("C", day(1), "A", 2),
        ("X", day(0), "X", 4),
    ]


def test_price_bands_start_on_second_row_and_atr_skips_inverted_range(answer):
    rows = [
        make_bar(0, high=11, low=9),
        make_bar(1, close=12, high=14, low=12),
        make_bar(2, close=14, high=1),
    ]
    columns = "ma20 upper_band lower_band true_range atr14"
    assert answer("price_bands", columns, stock_prices=rows) == [
        (10, None, None, 2, 2),
        (11, 13.828427, 8.171573, 4, 3),
        (12, 16, 8, None, 3),
    ]


def test_null_and_negative_volumes_are_treated_as_zero(answer):
    close_volume_pairs = [(10, None), (20, 100), (10, 300), (10, 200), (30, -5)]
    rows = [
        make_bar(n, close=close, volume=volume)
        for n, (close, volume) in enumerate(close_volume_pairs)
    ]
    assert answer(
        "volume_indicators", "date vwap30 relative_volume obv", stock_prices=rows
    ) == [
        (day(0), None, None, 0),
        (day(1), 20, None, 100),
        (day(2), 12.5, 6, -200),
        (day(3), 11.666667, 1.5, -200),
        (day(4), 11.666667, 0, -200),
    ]


def test_holiday_bar_is_forward_filled_but_does_not_split_gap(answer):
    rows = [
        make_bar(1, close=1),
        make_bar(2, close=None),
        make_bar(3, close=3),
        make_bar(5, close=5, volume=None),
    ]
    tables = {"stock_prices": rows, "listings": make_listings("AAA")}
    tables["trading_days"] = make_calendar(0, 1, 2, 4, 5, 6)
    gaps = answer("missing_trading_days", "gap_start gap_end missing_days", **tables)
    assert gaps == [(day(2), day(4), 2)]
    assert answer(
        "fill_calendar_gaps", "date source_date close volume filled", **tables
    ) == [
        (day(1), day(1), 1, 100, False),
        (day(2), day(1), 1, 0, True),
        (day(4), day(3), 3, 0, True),
        (day(5), day(5), 5, None, False),
    ]


def test_freshness_stops_at_delisting_and_ignores_invalid_and_future_bars(answer):
    listings = [
        *make_listings("A", "N"),
        *make_listings("D", delisted_on=day(0)),
        *make_listings("U", market=None),
    ]
    feed = [make_bar(1, "A"), make_bar(2, "A", -1.0), make_bar(date(2026, 7, 1), "A")]
    tables = {
        "listings": listings,
        "bar_feed": feed,
        "trading_days": make_calendar(0, 1, 2, 180, 181),
    }
    rows = make_price_rows(A=[1], D=[1], U=[1])
    assert answer(
        "ticker_freshness", "ticker days_behind status", stock_prices=rows, **tables
    ) == [
        ("A", 2, "stale"),
        ("D", 0, "current"),
        ("N", None, "never_loaded"),
        ("U", None, "unknown"),
    ]


def test_year_high_uses_364_day_lookback(answer):
    rows = [
        make_bar(0, close=50),
        make_bar(1, close=40),
        make_bar(365),
        *make_price_rows(UP=range(1, 16), X=[1]),
    ]
    tables = {"stock_prices": rows, "listings": make_listings("AAA", "NONE", "UP")}
    assert answer(
        "latest_metrics_screen", "ticker rsi_zone year_high below_high", **tables
    ) == [
        ("AAA", None, 40, 0.75),
        ("NONE", None, None, None),
        ("UP", "overbought", 15, 0),
    ]


def test_crossovers_ignore_equal_averages_and_positions_start_on_next_bar(answer):
    rows = make_price_rows(A=[10] * 30 + [12, 8, 9, 20])
    crossovers = answer("ma_crossovers", "date direction", stock_prices=rows)
    assert crossovers == [(day(32), "down"), (day(33), "up")]
    columns = "fast strategy_growth hold_growth held_bars entries"
    results = answer("crossover_strategy_returns", columns, stock_prices=rows)
    assert results == [
        (7, 0.666667, 2, 1, 1),
        *((fast_window, 1, 2, 0, 0) for fast_window in (10, 20, 50)),
    ]


def test_rsi_starts_on_fifteenth_row_and_top_band_includes_100(answer):
    rows = make_price_rows(UP=[*range(1, 17), 1], DOWN=range(20, 5, -1), FLAT=[3] * 20)
    columns = "zone start_date bars extreme_rsi ongoing"
    assert answer("rsi_extreme_episodes", columns, stock_prices=rows) == [
        ("overbought", day(14), 2, 100, False),
        ("oversold", day(14), 1, 0, True),
    ]
    columns = "rsi_band horizon observations mean_return up_share"
    expected = [(90, 1, 2, round((1 / 15 - 15 / 16) / 2, 6), 0.5)]
    assert answer("rsi_forward_returns", columns, stock_prices=rows) == expected


def test_top_movers_break_ties_by_ticker_and_are_limited_to_ten(answer):
    rows = make_price_rows(
        **{ticker: [3, 3.3] for ticker in "ABCDEFGHIJa"}, FLAT=[1, 1], LOSS=[2, 1]
    )
    assert answer("daily_top_movers", "side place ticker", stock_prices=rows) == [
        *(("gainer", rank, ticker) for rank, ticker in enumerate("ABCDEFGHIJ", 1)),
        ("loser", 1, "LOSS"),
    ]


def test_equal_volatilities_have_same_rank(answer):
    rows = make_price_rows(A=[5] * 31, B=[7] * 31, C=[1] * 30 + [2, 2], FEW=[1] * 30)
    expected_volatility = round(math.sqrt(1 / 30), 6)
    assert answer(
        "volatility_ranks", "date volatility place percentile", stock_prices=rows
    ) == [
        (day(30), 0, 1, 0),
        (day(30), 0, 1, 0),
        (day(30), expected_volatility, 3, 1),
        (day(31), expected_volatility, 1, 0),
    ]


def test_breadth_rollup_and_index_of_a_small_market(answer):
    rows = make_price_rows(A=[10, 11, 11], B=[20, 18, 36], UNLISTED=[1, 0, 1])
    listings = [
        *make_listings("A", sector="S", shares=6),
        *make_listings("B", sector="S", shares=1),
    ]
    tables = {"stock_prices": rows, "listings": listings}
    columns = "market date advancers decliners unchanged above_ma30 advance_line"
    assert answer("market_breadth", columns, **tables) == [
        ("QX", day(1), 1, 1, 0, 1, 0),
        ("QX", day(2), 1, 0, 1, 2, 1),
        ("unknown", day(2), 0, 0, 1, 0, 0),
    ]
    columns = "market sector bars tickers turnover mean_return"
    assert answer("sector_month_rollup", columns, **tables) == [
        ("QX", "S", 6, 2, 10600, 0.25),
        ("QX", "all", 6, 2, 10600, 0.25),
        ("all", "all", 8, 3, 10800, 0.2),
        ("unknown", "all", 2, 1, 200, 0),
        ("unknown", "unknown", 2, 1, 200, 0),
    ]
    index_rows = answer(
        "sector_index", "date members index_return index_level", **tables
    )
    assert index_rows == [(day(1), 2, 0.05, 105), (day(2), 1, 0, 105)]


def test_value_at_risk_is_fifth_largest_loss_of_previous_100_days(answer):
    closes = [100, 90, 100, 80, 100, 70, 100, 60, 100, 50] + [100] * 91 + [90, 45]
    run_requests = [
        {"run_id": 1, "tickers": ["A", None, "A"]},
        {"run_id": 2, "tickers": []},
    ]
    columns = "date members value_at_risk expected_shortfall breach"
    tables = {"stock_prices": make_price_rows(A=closes), "run_requests": run_requests}
    assert answer("watchlist_value_at_risk", columns, **tables)[99:] == [
        (day(100), 1, None, None, None),
        (day(101), 1, 0.1, 0.3, False),
        (day(102), 1, 0.1, 0.3, True),
    ]


def test_correlations_exclude_pairs_below_threshold(spark):
    prices_df = make_prices_df(
        spark, A=[10, 11] * 20, B=[20, 22] * 20, C=[11, 10] * 20, D=[5] * 40
    )
    requests_df = make_df(spark, RUN_REQUESTS, [{"run_id": 1, "tickers": list("ABCD")}])
    assert compute_watchlist_correlations(prices_df, requests_df).count() == 6
    correlated_df = compute_watchlist_correlations(
        prices_df, requests_df, threshold=0.7
    )
    assert correlated_df.select("ticker_a", "ticker_b").collect() == [("A", "B")]


def test_forged_end_marker_is_rejected_and_oversized_number_nulls_only_its_field(
    answer,
):
    # Synthetic adversarial payloads.
    long_digits = "1" * 1200
    payloads = [
        '[{"ticker":"A"}],[{"ticker":"end of payload"}]] junk',
        f'[{{"ticker":"{long_digits}","close":{long_digits},"open":0.{long_digits}}},{{"ticker":"B","close":2}}]',
        f'[{{"close":0{long_digits}}}]',
    ]
    batches = [(batch_id, None, payload) for batch_id, payload in enumerate(payloads)]
    validation_results = answer(
        "check_required_columns", "batch_id verdict", record_batches=batches
    )
    assert validation_results == [
        (0, "unreadable"),
        (1, "missing_column"),
        (2, "unreadable"),
    ]
    imported = answer(
        "import_json_records", "record_no ticker open close", record_batches=batches
    )
    assert imported == [(1, long_digits, 0.111111, None), (2, "B", None, 2)]


@pytest.mark.parametrize("compute", [compute_metrics, with_metrics])
def test_nan_close_is_treated_as_null(spark, compute):
    def collect_metrics(fourth_close):
        closes = [
            fourth_close if offset == 3 else 10.0 + offset % 5 for offset in range(60)
        ]
        bars_df = bars(
            spark,
            *(make_bar(offset, close=close) for offset, close in enumerate(closes)),
        )
        return records(
            compute(bars_df).select("date", "ma30", "rsi14", "volatility"), "date"
        )

    assert collect_metrics(math.nan) == collect_metrics(None)
    assert collect_metrics(math.inf)[-1]["ma30"] == 12


def test_duplicate_key_is_rejected_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(ConstraintError):
        warehouse.raw.upsert(bars(spark, make_bar(0), make_bar(0)))
    assert not list(tmp_path.rglob("*.parquet"))


def test_orphaned_staging_directory_is_superseded_after_next_publish(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    orphaned_dir = dataset.stage(spark.range(1))
    assert dataset.superseded(keep_versions=1) == []
    dataset.replace(spark.range(2))
    assert dataset.superseded(keep_versions=1) == [f"{dataset.path}/{orphaned_dir}"]


def test_quarantine_is_idempotent_for_same_output_path(answer, tmp_path):
    feed = [make_bar(0, bar_id=1), make_bar(1, close=-1.0, bar_id=2)]
    for _ in range(2):
        routed = answer(
            "quarantine_bad_bars", "bar_id destination", f"{tmp_path}/q", bar_feed=feed
        )
        assert routed == [(1, "accepted"), (2, "quarantine")]
