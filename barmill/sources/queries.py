"""Import and export jobs that run on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from barmill.indicators.metrics import compute_metrics
from barmill.schemas import BAR_COLUMNS, BARS, KEY, METRIC_RECORDS
from barmill.session import checkpoint, new_temp_path
from barmill.sources import json_records, landing
from barmill.sources.json_records import JsonLinesExport
from barmill.sources.tables import read_table, read_tables
from barmill.storage.dataset import Dataset


def import_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse JSON batches into typed bars, reporting unreadable batches in ``output/unreadable``."""
    output = output or new_temp_path(spark, "import")
    parsed = json_records.parse_payloads(read_table(spark, data_dir, "record_batches"))
    verdict = expr(
        "if(records IS NULL, if(has_payload, 'unreadable', 'no_payload'), NULL)"
    )
    extracted = checkpoint(json_records.extract_bars(parsed, verdict=verdict))
    unreadable = extracted.filter(isnotnull("verdict")).select("batch_id", "verdict")
    Dataset(spark, f"{output}/unreadable").report(unreadable, "payloads unreadable")
    return extracted.filter(isnotnull("record_no")).drop("verdict")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each JSON payload is present, well-formed, non-empty and has all eight columns."""
    batches = read_table(spark, data_dir, "record_batches")
    return json_records.validate_payloads(json_records.parse_payloads(batches))


def export_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every feed row as a JSON record, then read the records back."""
    export = JsonLinesExport(spark, output or new_temp_path(spark, "bar-records"))
    export.write(read_table(spark, data_dir, "bar_feed").select(*BAR_COLUMNS))
    return export.read(BARS)


def export_sorted_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export metrics globally sorted by ticker and date, then read them back with row numbers."""
    closes = read_table(spark, data_dir, "stock_prices").select(*KEY, "close")
    metrics = compute_metrics(json_records.repartition_by_ticker_range(closes))
    export = JsonLinesExport(spark, output or new_temp_path(spark, "metric-records"))
    export.write(metrics.sortWithinPartitions("ticker", "date"), decimals=None)
    return export.read_numbered(METRIC_RECORDS)


def union_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write vendor files, JSON batches and the typed feed to a single landing table.

    Bars are neither validated nor deduplicated.
    """
    table = Dataset(spark, output or new_temp_path(spark, "landing"))
    return table.replace(_read_deliveries(spark, data_dir))


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close differs between the vendor files, JSON batches and typed feed."""
    return landing.find_source_conflicts(_read_deliveries(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "vendor_files", "listings", "record_batches", "bar_feed"
    )
    return landing.union_deliveries(*tables)
