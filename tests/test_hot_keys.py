"""Code paths for skewed keys must give the same results when forced on small tables."""

import pytest

from barmill.analytics.comovement import compute_watchlist_correlations
from barmill.analytics.market import rank_by_volatility, get_top_movers
from barmill.analytics.queries import resolve_ticker_renames, watchlist_correlations
from barmill.operators import merge
from barmill.quality.queries import quarantine_bad_bars
from tests.helpers import physical_plan, make_prices_df


def test_top_movers_are_limited_before_the_shuffle_by_date(spark):
    prices = make_prices_df(spark, AAA=range(1, 50)).repartition(4)
    assert "10, Partial" in physical_plan(get_top_movers(prices))
