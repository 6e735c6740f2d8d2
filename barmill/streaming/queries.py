"""Entry points that replay each streaming job over full input tables in a data directory.

Each replay runs several micro-batches, stopping and restarting the stream between them. To run a
job on live data, give it a persistent root and call ``start`` with streams from ``read_inbox``.
"""

from pyspark.sql import DataFrame, SparkSession

from barmill.session import new_temp_path
from barmill.sources.tables import read_tables, table_path
from barmill.streaming.jobs import StreamJob, replay
from barmill.streaming.live import LatestMetrics, BarDeduplicator
from barmill.streaming.loaders import BarLoader, JsonRunLoader, VendorFileLoader
from barmill.streaming.monitors import (
    CompletenessMonitor,
    OutageMonitor,
    QualityMonitor,
)
from barmill.warehouse.layers import Warehouse


def _replay(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    """Replay ``job`` over the named input tables. Each table's first column must be its id."""
    return replay(
        job, {df.columns[0]: df for df in read_tables(job.spark, data_dir, *tables)}
    )


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all vendor files into a warehouse seeded with stored prices and return the mart."""
    warehouse = Warehouse.open(spark, raw_from=table_path(data_dir, "stock_prices"))
    return _replay(VendorFileLoader(warehouse), data_dir, "vendor_files")


def stream_upsert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw table and return its rows with the delivery count per key."""
    warehouse = Warehouse.open(spark, raw_from=table_path(data_dir, "stock_prices"))
    return _replay(BarLoader(warehouse), data_dir, "bar_feed")


def stream_json_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each JSON batch as an independent run, then return the mart."""
    return _replay(JsonRunLoader(Warehouse.open(spark)), data_dir, "record_batches")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's data quality violation counts per fetch hour."""
    return _replay(
        QualityMonitor(spark, new_temp_path(spark, "quality")), data_dir, "bar_feed"
    )


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each new or restated bar once."""
    return _replay(
        BarDeduplicator(spark, new_temp_path(spark, "versions")), data_dir, "bar_feed"
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each ticker in the feed."""
    return _replay(
        LatestMetrics(spark, new_temp_path(spark, "latest")), data_dir, "bar_feed"
    )


def stream_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run's completeness as of 15 minutes after its start."""
    job = CompletenessMonitor(spark, new_temp_path(spark, "completeness"))
    return _replay(job, data_dir, "run_requests", "bar_feed")


def stream_vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed vendor downloads into outage episodes with a maximum gap of 30 minutes."""
    return _replay(
        OutageMonitor(spark, new_temp_path(spark, "outages")), data_dir, "vendor_files"
    )
