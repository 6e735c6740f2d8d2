"""Tests for streaming job recovery after crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from barmill.schemas import INPUT_TABLES
from barmill.sources.tables import read_table, table_path
from barmill.sql import duckdb_sql
from barmill.streaming.jobs import read_inbox
from barmill.streaming.live import LatestMetrics, BarDeduplicator
from barmill.streaming.loaders import BarLoader, JsonRunLoader, Loader, VendorFileLoader
from barmill.streaming.monitors import (
    CompletenessMonitor,
    OutageMonitor,
    QualityMonitor,
)
from barmill.warehouse.layers import Warehouse
from tests.awkward import awkward_tables
from tests.helpers import assert_same_rows, connect_duckdb, write_tables

# Each job's input tables and the name of its reference SQL.
JOBS = {
    BarLoader: (["bar_feed"], "stream_upsert_restart"),
    VendorFileLoader: (["vendor_files"], "refresh_stream"),
    JsonRunLoader: (["record_batches"], "stream_json_runs"),
    QualityMonitor: (["bar_feed"], "stream_quality_windows"),
    CompletenessMonitor: (["run_requests", "bar_feed"], "stream_run_completeness"),
    OutageMonitor: (["vendor_files"], "stream_vendor_outages"),
    BarDeduplicator: (["bar_feed"], "stream_distinct_versions"),
    LatestMetrics: (["bar_feed"], "stream_latest_indicators"),
}

# Each loader's audit table and a subset of the rejection reasons it must contain.
EXPECTED_REJECTIONS = {
    BarLoader: ("stream_quarantine", {"unstorable", "negative_close,negative_volume"}),
    VendorFileLoader: ("file_verdicts", {"failed", "empty", "null_date", "unstorable"}),
    JsonRunLoader: ("refused_batches", {"unreadable", "missing_column", "duplicate"}),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **awkward_tables())


@pytest.mark.parametrize("kind", JOBS)
def test_job_is_idempotent_across_post_write_crash_and_idle_restart(
    spark, tables, tmp_path, kind
):
    input_names, sql_name = JOBS[kind]
    streams = []
    for name in input_names:
        read_table(spark, tables, name).repartition(2).write.parquet(
            str(tmp_path / name)
        )
        streams.append(read_inbox(spark, str(tmp_path / name), INPUT_TABLES[name], 1))
    processed_batch_ids = []

    class CrashingJob(kind):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise OSError("lost before the progress was saved")

    def make_job():
        if not issubclass(kind, Loader):
            return CrashingJob(spark, tmp_path / "job")
        prices_path = (
            None if kind is JsonRunLoader else table_path(tables, "stock_prices")
        )
        return CrashingJob(Warehouse.open(spark, tmp_path / "job", prices_path))

    with pytest.raises(StreamingQueryException, match="lost before"):
        make_job().catch_up(*streams)
    make_job().catch_up(*streams)
    make_job().catch_up(*streams)

    assert processed_batch_ids == [0, 1, 1]
    with connect_duckdb(tables) as duck:
        expected = duck.sql(duckdb_sql(sql_name)).to_arrow_table()
    assert_same_rows(make_job().result().toArrow(), expected)
    if kind in EXPECTED_REJECTIONS:
        name, reasons = EXPECTED_REJECTIONS[kind]
        assert reasons <= {
            row[-1] for row in make_job().warehouse.audit(name).read().collect()
        }
