"""Entry points that plan and execute runs using the input tables in a data directory.

A run uses the warehouse at ``root``, by default a new one in shared scratch space. An empty raw
table is seeded with the stored prices. If ``tickers`` is omitted, all listed tickers are requested.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.merge import full_outer_join_all
from barmill.operators.shares import sized_tasks
from barmill.plans import backfills, replay
from barmill.schemas import KEY, METRIC_COLUMNS, METRICS, VALUES
from barmill.session import new_temp_path
from barmill.sources.tables import read_table, read_tables, table_path
from barmill.warehouse.layers import Warehouse, bars_with_metrics
from barmill.windows import RunWindow, with_run_windows

RUN_DATE = date(2026, 6, 29)


def _open_warehouse(spark: SparkSession, data_dir: str, root: str | None) -> Warehouse:
    return Warehouse.open(spark, root, raw_from=table_path(data_dir, "stock_prices"))


def replay_scheduled_runs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the feed into empty tables and return each row with the run that last wrote it."""
    warehouse = Warehouse.open(spark, root)
    replay.replay(warehouse, read_table(spark, data_dir, "bar_feed"))
    raw = warehouse.raw.read(lineage=True)
    mart = warehouse.mart.read(lineage=True)
    return raw.selectExpr(*KEY, "delivery_id AS raw_run_id", "close").join(
        mart.selectExpr(*KEY, "delivery_id AS mart_run_id", *METRICS), list(KEY), "left"
    )


def run_outcomes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the run log with the status and row counts of each requested run."""
    requests, feed = read_tables(spark, data_dir, "run_requests", "bar_feed")
    with sized_tasks(spark, feed.count()):
        return (
            Warehouse.open(spark, root)
            .audit("run_log")
            .replace(replay.run_log(requests, feed))
        )


def resolve_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode (daily or backfill) and date range of each run request."""
    windows = with_run_windows(read_table(spark, data_dir, "run_requests"))
    return windows.select("run_id", "mode", "window_start", "window_end", "window_days")
