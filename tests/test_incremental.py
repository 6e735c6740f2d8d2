"""Incremental updates read and write only the affected data and match a full rebuild."""

import re
from contextlib import contextmanager
from datetime import datetime, timedelta

import numpy as np
import pytest

from barmill.operators import merge
from barmill.schemas import BAR_FEED, VENDOR_FILES
from barmill.sources.tables import read_table
from barmill.storage.changes import ChangeLog
from barmill.streaming.live import LatestMetrics
from barmill.streaming.monitors import OutageMonitor
from tests.helpers import (
    make_bar,
    closes_from_returns,
    collect_column,
    day,
    make_df,
    records,
    setting,
)

CLOSES = closes_from_returns(np.random.default_rng(0).normal(0, 0.02, 199))


@contextmanager
def plain_planning(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield


def read_last_written_part(dataset):
    return dataset.spark.read.parquet(dataset.folders()[-1])


def make_single_bar_file(spark, file_id, ticker, day_offset):
    body = f"Date,Close\n{day(day_offset)},990"
    return make_df(spark, VENDOR_FILES, [(file_id, ticker, None, None, body)])


def make_single_bar_files(spark, first_id, tickers, day_offset):
    body = f"Date,Close\n{day(day_offset)},990"
    files = [
        (first_id + n, ticker, None, None, body) for n, ticker in enumerate(tickers)
    ]
    return make_df(spark, VENDOR_FILES, files)


def test_semi_join_is_exact_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 3)
    matched = merge.semi_join(spark.range(5000), spark.range(0, 6000, 70))
    assert collect_column(matched, "id", ["id"]) == list(range(0, 5000, 70))


def test_live_metrics_write_only_updated_tickers(spark, tmp_path):
    job = LatestMetrics(spark, tmp_path)
    batches = [[make_bar(0, ticker) for ticker in "ABC"], [make_bar(1, "B", 20.0)]]
    for batch_id, rows in enumerate(batches):
        job.process(job.plan(make_df(spark, BAR_FEED, rows)), batch_id)
    assert read_last_written_part(job._tickers.dataset).count() == 1
    assert collect_column(job.result(), "ma7") == [10, 15, 10]


def test_late_failure_recomputes_only_affected_outage_episodes(spark, tmp_path):
    job = OutageMonitor(spark, tmp_path)
    start = datetime(2026, 6, 1)
    for batch_id, minutes in [(0, [0, 20, 80, 300, 600]), (1, [50]), (1, [50])]:
        files = [
            (n, f"T{n % 20}", start + timedelta(minutes=n), "down", None)
            for n in minutes
        ]
        job.process(job.plan(make_df(spark, VENDOR_FILES, files)), batch_id)
    assert collect_column(
        read_last_written_part(job._episodes.dataset), "files", ["started_at"]
    ) == [4, 0]
    episodes = records(job.result(), "started_at")
    assert [(row["files"], row["tickers"]) for row in episodes] == [
        (4, 2),
        (1, 1),
        (1, 1),
    ]


def test_change_log_is_compacted_and_idempotent_on_replay(spark, tmp_path):
    log = ChangeLog(spark, tmp_path, ["key"], compact_at=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        log.put(
            spark.sql(f"SELECT {batch_id % 3} AS key, {batch_id} AS value"), batch_id
        )
    assert len(log.dataset.folders()) == 2
    assert collect_column(log.read(), "value", ["key"]) == [3, 1, 2]
    assert collect_column(log.read(before=3), "value", ["key"]) == [0, 1, 2]
