"""Streaming jobs that load the warehouse.

The target tables serve as the jobs' state. Each row records its source delivery and is overwritten
only by a later one, so the result is independent of arrival order and batch boundaries. Deliveries
from different source types have no relative order, so load a warehouse from a single source type.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, nullif, when

from barmill.functions.rules import is_valid_bar, build_violation_conditions
from barmill.functions.text import all_matching_labels
from barmill.indicators.metrics import with_metrics
from barmill.operators.merge import broadcast_if_small, latest_per_key
from barmill.quality import gate
from barmill.schemas import BAR_COLUMNS, KEY, METRICS, METRIC_COLUMNS, SORT_KEY
from barmill.session import checkpoint, checkpoint_with_count
from barmill.sources import json_records, vendor_files
from barmill.storage.dataset import Dataset
from barmill.streaming.jobs import StreamJob
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.loads import changed_metrics
from barmill.warehouse.specs import MART, RAW
from barmill.warehouse.tables import DELIVERY


def _with_delivery_id(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumnRenamed(id_column, "delivery_id")


def _get_latest_deliveries(df: DataFrame) -> DataFrame:
    return latest_per_key(df, SORT_KEY, ["delivery_id"], deliveries=count("*"))


class Loader(StreamJob):
    """Base job for loading ``warehouse``. Its checkpoint is stored with, and tied to, the tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse


class BarLoader(Loader):
    """Upserts feed rows into the raw table, counting each exactly once.

    Rows that fail validation or violate table constraints go to the ``stream_quarantine`` audit
    table.
    """

    name = "bar_loader"

    def process(self, batch: DataFrame, batch_no: int) -> None:
        is_unstorable = RAW.is_unstorable()
        is_accepted = is_valid_bar() & ~is_unstorable
        reasons = all_matching_labels(
            {**build_violation_conditions(), "unstorable": is_unstorable}
        )
        quarantined = batch.filter(~is_accepted).withColumn("reasons", reasons)
        self.warehouse.audit("stream_quarantine").append_batch(quarantined, batch_no)
        accepted = batch.filter(is_accepted).selectExpr(
            *BAR_COLUMNS, "fetched_at AS delivered_at", "bar_id AS delivery_id"
        )
        latest_bars = latest_per_key(
            accepted, SORT_KEY, DELIVERY, deliveries=count("*")
        )
        self.warehouse.raw.upsert_newer(latest_bars, self.name, batch_no)

    def result(self) -> DataFrame:
        df = self.warehouse.raw.read(lineage=True)
        return df.select(*BAR_COLUMNS, "deliveries").fillna(0, ["deliveries"])


class VendorFileLoader(Loader):
    """Loads vendor files into the raw and mart tables, accepting or rejecting each file in full.

    The ``file_verdicts`` audit table records each outcome and its reason. A ticker's first file
    backfills the mart from its full stored history; later files write only the rows they could
    have changed. Tickers already in the mart when the stream first starts are assumed up to date.
    """

    name = "vendor_file_loader"

    def process(self, batch: DataFrame, batch_no: int) -> None:
        verdict = when(col("failure").isNotNull(), "failed").otherwise(
            gate.verdict(must_be_storable=True)
        )
        bars = checkpoint(vendor_files.parse_files(batch))
        verdicts = self.warehouse.audit("file_verdicts").append_batch(
            batch.join(
                gate.violation_counts(bars, ["file_id"]), "file_id", "left"
            ).select("file_id", "ticker", "fetched_at", verdict.alias("verdict")),
            batch_no,
        )
        accepted_files = verdicts.filter(col("verdict") == gate.PASSED)
        accepted_bars = bars.join(accepted_files, "file_id", "left_semi")
        latest_bars = _get_latest_deliveries(
            _with_delivery_id(accepted_bars, "file_id")
        )
        self.warehouse.raw.upsert_newer(latest_bars, self.name, batch_no)
        self._update_mart(
            accepted_bars, accepted_files.select("ticker").distinct(), batch_no
        )

    def _update_mart(self, bars: DataFrame, tickers: DataFrame, batch_no: int) -> None:
        """Upsert changed metrics, then record new tickers once the mart has committed.

        A replayed batch ignores the tickers recorded by its earlier attempt.
        """
        mart = self.warehouse.mart
        state = Dataset(self.spark, f"{self.root}/state/mart_tickers")
        if not state.exists():
            state.replace(
                mart.read().selectExpr("ticker", "-1L AS batch_no").distinct()
            )
        known = state.read().filter(col("batch_no") < batch_no)
        new_tickers, new_count = checkpoint_with_count(
            tickers.join(known, "ticker", "left_anti")
        )
        new_tickers = broadcast_if_small(new_tickers, new_count)
        metrics = changed_metrics(
            self.warehouse, bars, new_tickers if new_count else None
        )
        mart.upsert_newer(metrics, self.name, batch_no)
        if new_count:
            state.append_batch(
                new_tickers.selectExpr("ticker", f"{batch_no}L AS batch_no"), batch_no
            )

    def result(self) -> DataFrame:
        return self.warehouse.mart.read().select(*METRIC_COLUMNS)


class JsonRunLoader(Loader):
    """Loads each JSON batch as an independent run, computing metrics only from its own closes.

    Batches that fail validation are logged in the ``refused_batches`` audit table. A run with a
    metric that overflows its mart column is loaded into the raw table only.
    """

    name = "json_run_loader"

    def process(self, batch: DataFrame, batch_no: int) -> None:
        parsed = checkpoint(json_records.parse_payloads(batch))
        bars = checkpoint(json_records.extract_bars(parsed))
        rejected = self.warehouse.audit("refused_batches").append_batch(
            self._refused(parsed, bars), batch_no
        )
        accepted = _with_delivery_id(
            bars.join(rejected, "batch_id", "left_anti"), "batch_id"
        )
        self.warehouse.raw.upsert_newer(
            _get_latest_deliveries(accepted), self.name, batch_no
        )

        # Each run arrived as a single input row, so it fits in one task.
        closes = accepted.select("delivery_id", *KEY, "close").repartition(
            "delivery_id"
        )
        has_overflow = bool_or(MART.is_unstorable()).over(
            Window.partitionBy("delivery_id")
        )
        metrics = with_metrics(closes, keys=["delivery_id", "ticker"])
        valid_metrics = metrics.withColumn("overflows", has_overflow).filter(
            ~col("overflows")
        )
        self.warehouse.mart.upsert_newer(
            _get_latest_deliveries(valid_metrics), self.name, batch_no
        )

    @staticmethod
    def _refused(parsed: DataFrame, bars: DataFrame) -> DataFrame:
        reason = coalesce(
            nullif("verdict", lit(gate.PASSED)), gate.verdict(must_be_storable=True)
        )
        return (
            json_records.validate_payloads(parsed)
            .join(gate.violation_counts(bars, ["batch_id"]), "batch_id", "left")
            .select("batch_id", reason.alias("reason"))
            .filter(col("reason") != gate.PASSED)
        )

    def result(self) -> DataFrame:
        df = self.warehouse.mart.read(lineage=True)
        return df.selectExpr(*KEY, "delivery_id AS batch_id", "close", *METRICS)
