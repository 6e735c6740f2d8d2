"""Larger tables get more tasks, not larger ones, and the same results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from barmill.analytics.corporate import adjusted_closes, total_returns
from barmill.operators import shares
from barmill.plans import queries, replay
from barmill.schemas import CORPORATE_ACTIONS, VENDOR_FILES
from barmill.sql import duckdb_sql
from barmill.streaming.loaders import VendorFileLoader
from tests.helpers import (
    assert_same_rows,
    make_bar,
    collect_column,
    day,
    connect_duckdb,
    make_df,
    setting,
    make_prices_df,
    write_tables,
)

DAYS = 10
ROWS_PER_PARTITION = 10 * DAYS

# Hashing deals tickers unevenly, so a task may get a few shares' worth.
MAX_PARTITION_ROWS = 3 * ROWS_PER_PARTITION


@pytest.fixture
def tickers(spark, monkeypatch):
    """Enough tickers of ``DAYS`` bars to give every core six shares."""
    monkeypatch.setattr(shares, "ROWS_PER_TASK", ROWS_PER_PARTITION)
    return [
        f"T{n}"
        for n in range(
            6 * spark.sparkContext.defaultParallelism * ROWS_PER_PARTITION // DAYS
        )
    ]


@pytest.fixture
def prices(spark, tickers):
    return make_prices_df(spark, **dict.fromkeys(tickers, range(1, DAYS + 1)))


def max_partition_size(rows):
    return max(
        rows.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )


def test_a_stream_batch_keeps_its_tasks_and_is_merged_in_shares(
    spark, warehouse, prices
):
    tasks = 6 * spark.sparkContext.defaultParallelism
    count = warehouse.raw.upsert_newer(prices.repartition(tasks, "id"), "s", 0)
    stored = warehouse.raw.read()
    assert len(stored.inputFiles()) == tasks
    assert len(set(collect_column(stored, "id"))) == count == prices.count()
    assert max_partition_size(stored) <= MAX_PARTITION_ROWS


def test_a_bar_that_many_files_bring_is_queued_once(spark, warehouse):
    files = [(n, "AAA", None, None, f"Date,Close\n{day(0)},{n}") for n in range(1, 21)]
    VendorFileLoader(warehouse).process(make_df(spark, VENDOR_FILES, files), 0)
    queued = spark.read.parquet(*warehouse.raw.dataset.folders())
    assert queued.select("close", "delivery_id", "deliveries").collect() == [
        (20, 20, 20)
    ]


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (adjusted_closes, "restated", [0.5, 1, *range(3, DAYS + 1)]),
        (total_returns, "split_ratio", [1, 1, 2] + [1] * (DAYS - 3)),
    ],
)
def test_corporate_actions_are_applied_in_shares(
    spark, tickers, prices, job, name, expected
):
    split = {"ex_date": day(2), "kind": "split", "amount": 2.0}
    splits = [
        {"action_id": n, "ticker": ticker, **split} for n, ticker in enumerate(tickers)
    ]
    result = job(prices, make_df(spark, CORPORATE_ACTIONS, splits))
    assert max_partition_size(result) <= MAX_PARTITION_ROWS
    assert collect_column(result, name) == expected * len(tickers)


@pytest.mark.parametrize("query", [queries.replay_scheduled_runs, queries.run_outcomes])
def test_runs_are_judged_and_replayed_in_shares(
    spark, tmp_path, monkeypatch, tickers, query
):
    rows = (
        make_bar(n, one, n + 1.0, run_id=len(one))
        for one in tickers
        for n in range(DAYS)
    )
    feed = [{"bar_id": number, **row} for number, row in enumerate(rows)]
    data = write_tables(
        tmp_path, bar_feed=feed, run_requests=[{"run_id": n} for n in range(5)]
    )
    largest = []

    def watched(step):
        def run(*args, **options):
            result = step(*args, **options)
            largest.append(max_partition_size(result))
            return result

        return run

    monkeypatch.setattr(
        replay.gate, "counts_per_key", watched(replay.gate.counts_per_key)
    )
    monkeypatch.setattr(replay, "with_metrics", watched(replay.with_metrics))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1):
        settings = spark.conf.getAll
        result = query(spark, data).toArrow()
        assert spark.conf.getAll == settings
    assert max(largest) <= MAX_PARTITION_ROWS
    with connect_duckdb(data) as duck:
        assert_same_rows(result, duck.sql(duckdb_sql(query.__name__)).to_arrow_table())
