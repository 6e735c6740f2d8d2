"""Tests for models, using independent NumPy fits and synthetic data with known ground truth."""

from datetime import datetime

import numpy as np
import pytest

from barmill.models import anomalies, clusters, factor, forecasts, queries, regimes
from barmill.schemas import BAR_FEED, LISTINGS, STOCK_PRICES
from barmill.sql import duckdb_sql
from tests.helpers import (
    make_bar,
    closes_from_returns,
    collect_column,
    day,
    make_df,
    records,
    returns_by_ticker,
    make_prices_df,
)


def split_examples(duck, sql_name):
    """Return the training design matrix and labels, then the scoring rows and design matrix."""
    examples = (
        duck.sql(duckdb_sql(sql_name))
        .order("ticker, date")
        .to_arrow_table()
        .to_pylist()
    )
    training_rows = [
        row for row in examples if row["outcome_date"] < queries.SCORING_START_DATE
    ]
    scoring_rows = [
        row for row in examples if row["date"] >= queries.SCORING_START_DATE
    ]
    x_train, x_score = (
        np.array([[1, *r["features"]] for r in rows])
        for rows in (training_rows, scoring_rows)
    )
    return (
        x_train,
        np.array([row["label"] for row in training_rows], float),
        scoring_rows,
        x_score,
    )


def test_direction_model_matches_maximum_likelihood_fit(spark, data_dir, duck):
    x_train, y_train, scoring_rows, x_score = split_examples(duck, "direction_examples")
    rows = records(queries.predict_direction(spark, data_dir), "ticker", "date")
    assert [(r["date"], r["went_up"]) for r in rows] == [
        (r["date"], r["label"]) for r in scoring_rows
    ]
    if rows:
        weights = np.zeros(6)
        for _ in range(25):
            probs = 1 / (1 + np.exp(-x_train @ weights))
            hessian = x_train.T * (probs * (1 - probs)) @ x_train
            weights += np.linalg.solve(hessian, x_train.T @ (y_train - probs))
        expected = 1 / (1 + np.exp(-x_score @ weights))
        np.testing.assert_allclose(
            [row["up_probability"] for row in rows], expected, atol=0.002
        )


def test_volatility_forecast_matches_least_squares_fit(spark, data_dir, duck):
    x_train, y_train, scoring_rows, x_score = split_examples(
        duck, "volatility_examples"
    )
    rows = records(queries.forecast_volatility(spark, data_dir), "ticker", "date")
    assert [r["realised"] for r in rows] == pytest.approx(
        [r["label"] for r in scoring_rows], abs=1e-9
    )
    if rows:
        expected = x_score @ np.linalg.lstsq(x_train, y_train)[0]
        np.testing.assert_allclose(
            [row["forecast"] for row in rows], expected, atol=1e-8
        )


@pytest.mark.parametrize("split", [day(0), day(60)])
def test_regressions_score_even_without_a_unique_fit(spark, split):
    predictions = forecasts.predict_up_probabilities(
        make_prices_df(spark, UP=range(10, 110)), split
    )
    assert all(0 <= prob <= 1 for prob in collect_column(predictions, "up_probability"))
    flat_forecasts = forecasts.predict_volatility(
        make_prices_df(spark, FLAT=[5] * 100), split
    )
    assert set(collect_column(flat_forecasts, "forecast")) == {0}


def garch_by_recurrence(returns, alpha, beta):
    target_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for squared_return in returns**2:
        log_likelihood = (
            log_likelihood - (np.log(variance) + squared_return / variance) / 2
        )
        variance = (
            target_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_reach_grid_search_optimum(spark, data_dir, duck):
    returns = returns_by_ticker(duck)
    eligible = returns.columns[(returns.count() >= 100) & returns.abs().gt(0).any()]
    fits = records(queries.garch_volatility(spark, data_dir), "ticker")
    assert [fit["ticker"] for fit in fits] == sorted(eligible)
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 90), np.linspace(0, 1, 90) ** 2
    )
    for fit in fits:
        series = returns[fit["ticker"]].dropna().to_numpy()
        assert (
            min(fit["alpha"], fit["beta"]) >= 0 and fit["alpha"] + fit["beta"] <= 0.999
        )
        reported = fit["returns"], fit["log_likelihood"], fit["next_volatility"]
        recomputed = len(series), *garch_by_recurrence(
            series, fit["alpha"], fit["beta"]
        )
        assert reported == pytest.approx(recomputed, rel=1e-9)
        grid_log_likelihoods, _ = garch_by_recurrence(
            series, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        assert fit["log_likelihood"] > grid_log_likelihoods.max() - 0.2


def test_market_factor_matches_leading_singular_vector(spark, data_dir, duck):
    returns = returns_by_ticker(duck)
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.min() < returns.max())]
    rows = records(queries.market_factor_loadings(spark, data_dir), "ticker")
    assert [(row["ticker"], row["returns"]) for row in rows] == list(
        eligible.count().items()
    )
    if rows:
        z_scores = ((eligible - eligible.mean()) / eligible.std()).fillna(0)
        _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
        loadings = components[0] * np.sign(components[0].sum()) * np.sqrt(len(rows))
        np.testing.assert_allclose(
            [row["loading"] for row in rows], loadings, atol=1e-8
        )
        assert rows[0]["explained_share"] == pytest.approx(
            singular_values[0] ** 2 / (singular_values**2).sum()
        )


def test_iterative_factor_matches_single_block_result(spark):
    rng = np.random.default_rng(2)
    market_returns = rng.normal(0, 0.02, 80)
    closes = {
        f"T{n}": closes_from_returns(market_returns + rng.normal(0, 0.005, 80))
        for n in range(30)
    }
    prices = make_prices_df(spark, **closes)
    single_block_loadings, iterative_loadings = (
        collect_column(
            factor.compute_leading_factor(prices, block_cells=cells),
            "loading",
            ["ticker"],
        )
        for cells in (80 * 80, 80 * 6)
    )
    np.testing.assert_allclose(iterative_loadings, single_block_loadings, atol=1e-8)


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points, rng):
    centroids = [rng.choice(points)]
    for _ in range(5):
        min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(60):
        distances = squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_clustering_converges_near_best_k_means_cost(spark, data_dir, duck):
    returns = returns_by_ticker(duck)
    eligible = returns.loc[:, returns.count() >= 30]
    rows = records(queries.cluster_tickers(spark, data_dir), "ticker")
    assert [row["ticker"] for row in rows] == list(eligible.columns)
    if rows:
        features = np.array([[row[name] for name in clusters.FEATURES] for row in rows])
        expected = np.column_stack(
            [eligible.mean(), eligible.std(), eligible.eq(0).sum() / eligible.count()]
        )
        np.testing.assert_allclose(features, expected, atol=1e-9)

        points = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = np.array([row["cluster"] for row in rows])
        distances = squared_distances(points, labels)
        assert set(labels) == set(range(6))
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
        best_cost = min(
            k_means_cost(points, np.random.default_rng(seed)) for seed in range(20)
        )
        assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_cost


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1] * 9, 1),
        ([0.1, 0.2, 0.3] * 7, 3),
        ([1e3, *(n / 1e3 for n in range(8))], 6),
    ],
)
def test_clustering_handles_duplicate_and_near_duplicate_points(
    spark, values, expected
):
    schema = ", ".join(f"{name} double" for name in clusters.FEATURES)
    features = make_df(spark, schema, [(value, 0.1, 0.0) for value in values])
    labels = {row["cluster"] for row in records(clusters.with_clusters(features))}
    assert labels == set(range(expected))


def test_regimes_are_detected_in_markets_with_different_volatility(spark):
    rng = np.random.default_rng(4)
    is_turbulent = np.arange(300) % 100 >= 75
    closes, listings = {"UNLISTED": [1, 2]}, []
    for market, base_volatility in (("QX", 0.004), ("QY", 0.015)):
        for i in range(15):
            returns = rng.normal(0, base_volatility * np.where(is_turbulent, 3, 1))
            closes[f"{market}{i}"] = closes_from_returns(returns)
            listings.append({"ticker": f"{market}{i}", "market": market})
    daily_stats = regimes.daily_market_stats(
        make_prices_df(spark, **closes), make_df(spark, LISTINGS, listings)
    )
    predicted = np.array(
        collect_column(regimes.with_regimes(daily_stats), "regime", ["market", "date"])
    )
    assert np.mean((predicted == "turbulent") == np.tile(is_turbulent, 2)) > 0.93


def test_one_regime_per_market_and_date(spark, data_dir):
    rows = records(queries.market_regimes(spark, data_dir))
    assert len({(row["market"], row["date"]) for row in rows}) == len(rows)
    assert all(0 <= row["turbulent_probability"] <= 1 for row in rows)


def test_flags_injected_anomalies_but_not_market_wide_crash(spark):
    rng = np.random.default_rng(6)
    market_returns = np.where(np.arange(119) == 110, -0.3, 0)
    history, feed = [], []
    for ticker_index in range(20):
        for n, close in enumerate(
            closes_from_returns(market_returns + rng.normal(0, 0.01, 119))
        ):
            fields = {"high": close * 1.01, "low": close * 0.99, "bar_id": len(feed)}
            row = make_bar(
                n, f"T{ticker_index}", close, volume=rng.integers(500, 2000), **fields
            )
            if n >= 100:
                feed.append({**row, "fetched_at": datetime(2026, 6, 1)})
            elif ticker_index:
                history.append(row)
    # Synthetic anomalies. The first belongs to a ticker with no history.
    injected = {
        5: {"close": 0.0},
        45: {"open": -5.0},
        85: {"volume": 10**9},
        125: {"high": 1.0},
    }
    injected[165] = make_bar(105, "T8", 10 * feed[165]["close"], volume=900)
    for bar_id, overrides in injected.items():
        feed[bar_id].update(overrides)

    scores = anomalies.score_bars(
        make_df(spark, STOCK_PRICES, history), make_df(spark, BAR_FEED, feed)
    )
    flagged = {
        row["bar_id"]: row["main_feature"] for row in records(scores) if row["suspect"]
    }
    assert set(flagged) == set(injected)
    main_features = [flagged[bar_id] for bar_id in (85, 125, 165)]
    assert main_features == ["volume", "outside_range", "move_against_peers"]


def test_anomalous_bar_is_flagged_even_if_corrected_later(spark):
    # Synthetic bad data: a 10x close and several invalid bars.
    rows = [
        make_bar(40, close=1000.0),
        make_bar(40, close=100.0),
        make_bar(41, close=100.0),
    ]
    rows += [
        make_bar(42, close=None),
        make_bar(None, close=100.0),
        make_bar(42, close=100.0, volume=-1),
    ]
    for i, row in enumerate(rows):
        row.update(bar_id=i, fetched_at=datetime(2026, 6, 1, i))
    feed = make_df(spark, BAR_FEED, rows)
    scores = anomalies.score_bars(make_prices_df(spark, AAA=[100] * 40), feed)
    assert [
        (r["score"], r["fault"], r["suspect"]) for r in records(scores, "bar_id")
    ] == [
        (pytest.approx(np.log(10) / 0.01), None, True),
        (0, None, False),
        (0, None, False),
        (None, "null_close", True),
        (None, "null_date", True),
        (0, "negative_volume", True),
    ]


def test_every_bar_has_finite_score_or_fault_code(spark, data_dir, duck):
    rows = records(queries.anomalous_bar_scores(spark, data_dir), "bar_id")
    is_scorable = (
        "date IS NOT NULL AND ticker IS NOT NULL AND coalesce(isfinite(close), false)"
    )
    expected = duck.sql(
        f"SELECT bar_id, {is_scorable} FROM bar_feed ORDER BY bar_id"
    ).fetchall()
    assert [(row["bar_id"], row["score"] is not None) for row in rows] == expected
    assert all(
        row["fault"] if row["score"] is None else np.isfinite(row["score"])
        for row in rows
    )


def test_stationary_noise_stays_calm_when_volatile_ticker_stops_trading(spark):
    closes, listings = {}, []
    for seed, num_tickers in enumerate([30, 30, 30, 30, 10, 3, 1, 1]):
        rng = np.random.default_rng(seed)
        for i in range(num_tickers):
            closes[f"T{seed}.{i}"] = closes_from_returns(rng.normal(0, 0.015, 400))
            listings.append({"ticker": f"T{seed}.{i}", "market": f"M{seed}"})
    closes["LIVELY"] = closes_from_returns(rng.normal(0, 0.06, 200))
    listings.append({"ticker": "LIVELY", "market": "M5"})
    daily_stats = regimes.daily_market_stats(
        make_prices_df(spark, **closes), make_df(spark, LISTINGS, listings)
    )
    assert set(
        collect_column(regimes.with_regimes(daily_stats), "regime", ["date"])
    ) == {"calm"}


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_PASSES", 1)
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    points = np.random.default_rng(0).normal(size=(60, 3))
    schema = ", ".join(f"{name} double" for name in clusters.FEATURES)
    with pytest.raises(ArithmeticError, match="regimes"):
        regimes._estimate_turbulent_probabilities(points[:, 0])
    with pytest.raises(ArithmeticError, match="clusters"):
        clusters.with_clusters(make_df(spark, schema, points.tolist()))
