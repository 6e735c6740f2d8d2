"""Tests for bulk replay, which resolves the latest run per key once for the raw and mart tables."""

import pytest

from barmill.operators import merge
from barmill.plans import replay
from barmill.schemas import BAR_FEED
from barmill.warehouse.tables import KeyedTable
from tests.helpers import make_bar, collect_column, day, make_df


def make_run_bars(run_id, closes, first_day=0, ticker="AAA"):
    """Build one run's bars on consecutive days. Bar IDs are not unique across runs."""
    daily_closes = enumerate(closes, first_day)
    return [
        make_bar(n, ticker, close, run_id=run_id, bar_id=n) for n, close in daily_closes
    ]


def collect_stored_rows(table, value_column):
    df = table.read(lineage=True).orderBy("date")
    return df.select("date", "delivery_id", "deliveries", value_column).collect()


def test_replay_skips_metrics_for_overwritten_runs_and_does_not_revalidate(
    spark, warehouse, monkeypatch
):
    delivery_ids = []
    original_with_metrics = replay.with_metrics

    def spy_with_metrics(closes, **kwargs):
        delivery_ids.extend(collect_column(closes, "delivery_id"))
        return original_with_metrics(closes, **kwargs)

    monkeypatch.setattr(replay, "with_metrics", spy_with_metrics)
    monkeypatch.delattr(KeyedTable, "_checked_sizes")
    replay.replay(
        warehouse,
        make_df(
            spark,
            BAR_FEED,
            make_run_bars(1, [1.0, 2.0]) + make_run_bars(2, [10.0, 20.0]),
        ),
    )
    assert delivery_ids == [2, 2]
    assert collect_stored_rows(warehouse.mart, "ma7") == [
        (day(0), 2, 2, 10),
        (day(1), 2, 2, 15),
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_each_table_keeps_its_latest_accepted_run_per_key(
    spark, warehouse, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 1)
        monkeypatch.setattr(merge, "ROWS_PER_SALT", 1)
    valid = make_run_bars(1, [10.0, 20.0, 30.0], 28) + make_run_bars(2, [50.0], 29)
    # Synthetic, deliberately invalid runs.
    huge_return = make_run_bars(3, [0.001, 70.0], 30)
    rejected = (
        make_run_bars(4, [1.0], 28) * 2
        + make_run_bars(5, [1.0, None], 28)
        + make_run_bars(6, [1.0], ticker=None)
    )
    missing_run_id = make_run_bars(None, [1.0], 28)
    replay.replay(
        warehouse,
        make_df(spark, BAR_FEED, valid + huge_return + rejected + missing_run_id),
    )
    assert collect_stored_rows(warehouse.raw, "volume") == [
        (day(28), 1, 1, 100),
        (day(29), 2, 2, 100),
        (day(30), 3, 2, 100),
        (day(31), 3, 1, 100),
    ]
    assert collect_stored_rows(warehouse.mart, "ma7") == [
        (day(28), 1, 1, 10),
        (day(29), 2, 2, 50),
        (day(30), 1, 1, 20),
    ]
    assert warehouse.raw.dataset.version().notes["sizes"] == {"202601": 3, "202602": 1}
    assert warehouse.mart.dataset.version().notes["sizes"] == {"202601": 3}


@pytest.mark.parametrize(
    ("closes", "raw_rows"), [([], 0), ([None], 0), ([0.001, 70.0], 2)]
)
def test_mart_stays_empty_when_it_accepts_no_runs(spark, warehouse, closes, raw_rows):
    replay.replay(warehouse, make_df(spark, BAR_FEED, make_run_bars(1, closes)))
    assert warehouse.raw.read().count() == raw_rows
    assert warehouse.mart.is_empty()
