"""Calm and turbulent market regimes, from a two-state hidden Markov model (Hamilton, 1989).

Spark aggregates all tickers to one row per market and day, so group size is bounded by the calendar.
Each market is then fitted separately, since markets differ in volatility and holidays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, nullif, sqrt, when

from barmill.functions.frames import window_by_date, whole
from barmill.indicators.series import get_plausible_returns
from barmill.session import ship_to_executors

# A second regime cannot be identified with too few days or too little variation.
_MIN_DAYS = 20
_MIN_STDDEV = 1e-3

# Pseudocounts added to the observed transitions; they imply a mean regime duration of fifty days.
_PRIOR_TRANSITIONS = np.array([[490.0, 10.0], [10.0, 490.0]])

_MAX_PASSES = 5000
_CONVERGENCE_TOLERANCE = 1e-3

# Parameters added by the second state: its mean and two transition probabilities.
_EXTRA_PARAMETERS = 3


def daily_market_stats(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the mean, mean absolute and root mean square return per market and day.

    ``stress`` is the mean of the nonzero absolute returns, each normalised by its ticker's average,
    so a volatile new listing does not look like a regime change. No rolling average is applied: it
    would introduce autocorrelation and produce spurious regimes even in pure noise.
    """
    abs_return = nullif(F.abs("daily_return"), lit(0.0))
    return (
        get_plausible_returns(prices)
        .withColumn(
            "stress", abs_return / avg(abs_return).over(whole(window_by_date("ticker")))
        )
        .join(listings.select("ticker", "market").dropna(), "ticker")
        .groupBy("market", "date")
        .agg(
            count("*").alias("tickers"),
            avg("daily_return").alias("mean_return"),
            avg(F.abs("daily_return")).alias("mean_move"),
            sqrt(avg(col("daily_return") ** 2)).alias("volatility"),
            coalesce(avg("stress"), lit(1.0)).alias("stress"),
        )
    )


def with_regimes(days: DataFrame) -> DataFrame:
    """Add ``turbulent_probability`` and ``regime`` to the output of ``daily_market_stats``.

    Labels are retrospective: each also depends on later days. A market is labelled calm throughout
    if two persistent states fit no better than a model without regimes.
    """

    def score_market(market: pa.Table) -> pa.Table:
        market = market.sort_by("date")
        # The square root makes values within a regime approximately normal, even with few tickers.
        levels = np.sqrt(market["stress"].to_numpy())
        return market.append_column(
            "turbulent_probability", pa.array(_estimate_turbulent_probabilities(levels))
        )

    schema = days.withColumn("turbulent_probability", lit(0.0)).schema
    regime = when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return (
        days.groupBy("market")
        .applyInArrow(ship_to_executors(score_market), schema)
        .withColumn("regime", regime)
    )


def _estimate_turbulent_probabilities(levels: np.ndarray) -> np.ndarray:
    """Estimate each day's posterior probability of the higher-mean state using Baum-Welch.

    The states share a variance, so a higher level never favours the calm state. Returns zeros unless
    the Bayesian information criterion prefers this model to both a single state and a memoryless
    mixture of the same two states.
    """
    if len(levels) < _MIN_DAYS or levels.std() < _MIN_STDDEV:
        return np.zeros(len(levels))
    posteriors = np.eye(2)[
        (levels.argsort().argsort() >= 0.8 * len(levels)).astype(int)
    ]
    transition_counts = _PRIOR_TRANSITIONS
    prev_loglik = -np.inf
    for _ in range(_MAX_PASSES):
        means = levels @ posteriors / posteriors.sum(axis=0)
        squared_errors = (levels[:, None] - means) ** 2
        variance = (posteriors * squared_errors).sum() / len(levels) + _MIN_STDDEV**2
        log_emissions = -(squared_errors / variance + np.log(variance)) / 2
        log_scale = log_emissions.max(axis=1)
        emissions = np.exp(log_emissions - log_scale[:, None])
        transition_probs = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        posteriors, expected_counts, likelihoods = _forward_backward(
            emissions, transition_probs
        )
        transition_counts = _PRIOR_TRANSITIONS + expected_counts
        loglik = np.sum(log_scale + np.log(likelihoods))
        if abs(loglik - prev_loglik) < _CONVERGENCE_TOLERANCE:
            break
        prev_loglik = loglik
    else:
        raise ArithmeticError(f"the regimes did not settle in {_MAX_PASSES} passes")
    single_state_loglik = -len(levels) * (1 + np.log(levels.var())) / 2
    mixture_loglik = np.sum(log_scale + np.log(emissions @ posteriors.mean(axis=0)))
    if (
        loglik - max(single_state_loglik, mixture_loglik)
        < _EXTRA_PARAMETERS * np.log(len(levels)) / 2
    ):
        return np.zeros(len(levels))
    return posteriors[:, means.argmax()].clip(0, 1)


def _forward_backward(
    emissions: np.ndarray, transition_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return daily state posteriors, expected transition counts and daily predictive likelihoods."""
    posteriors = np.empty_like(emissions)
    likelihoods = np.empty(len(emissions))
    predicted_probs = np.full(2, 0.5)
    for day, emission in enumerate(emissions):
        likelihoods[day] = predicted_probs @ emission
        posteriors[day] = predicted_probs * emission / likelihoods[day]
        predicted_probs = posteriors[day] @ transition_probs
    expected_counts = np.zeros((2, 2))
    for day in reversed(range(len(emissions) - 1)):
        joint = (
            posteriors[day][:, None]
            * transition_probs
            * posteriors[day + 1]
            / (posteriors[day] @ transition_probs)
        )
        posteriors[day] = joint.sum(axis=1)
        expected_counts += joint
    return posteriors, expected_counts, likelihoods
