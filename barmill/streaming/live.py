"""Consumer-facing streaming jobs: deduplicated bars and the latest metrics per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    desc,
    inline,
    row_number,
    struct,
)

from barmill.functions.frames import window_by_date
from barmill.functions.rules import filter_valid_bars
from barmill.indicators.metrics import TAIL_BARS, latest_metrics
from barmill.operators.merge import latest_per_key, semi_join
from barmill.schemas import DELIVERY_ORDER, KEY, SORT_KEY
from barmill.session import task_count
from barmill.storage.changes import ChangeLog
from barmill.storage.dataset import Dataset
from barmill.streaming.jobs import StreamJob


class BarDeduplicator(StreamJob):
    """Deduplicates valid bars on key, close and volume into an append-only table.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a version to one task, whereas
    an aggregation combines duplicates before the shuffle. The state tracks the timestamp of the
    batch in which each version first appeared, and the version is emitted only in that batch.
    """

    name = "version_filter"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.state_partitions = task_count(spark)
        self._versions = Dataset(spark, f"{self.root}/bar_versions")

    def plan(self, *streams: DataFrame) -> DataFrame:
        (bars,) = streams
        dedup_columns = [*KEY, "close", "volume"]
        # In a stream this is the micro-batch timestamp, which Spark persists and reuses on replay.
        batch_time = current_timestamp()
        return (
            filter_valid_bars(bars)
            .withColumns({"close": F.abs("close"), "batch_time": batch_time})
            .groupBy(*dedup_columns)
            .agg(
                F.min("batch_time").alias("first_seen"),
                F.max("batch_time").alias("last_seen"),
            )
            .filter(col("first_seen") == col("last_seen"))
            .select(*dedup_columns)
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self._versions.append_batch(batch, batch_no)

    def result(self) -> DataFrame:
        return self._versions.read()


class LatestMetrics(StreamJob):
    """Maintains each ticker's latest close, moving averages, return and volatility.

    Handles both new bars and corrections. A date that falls out of a ticker's latest 31 can never
    re-enter them, so those bars are the only state needed per ticker. They are stored in the same
    row as the metrics, and each batch writes rows only for the tickers it contains.
    """

    name = "latest_metrics"

    _BAR = ("date", "close", *DELIVERY_ORDER)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._tickers = ChangeLog(spark, f"{self.root}/latest_metrics", ["ticker"])

    def plan(self, *streams: DataFrame) -> DataFrame:
        (bars,) = streams
        return filter_valid_bars(bars).select("ticker", *self._BAR)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        if self._tickers.dataset.exists():
            batch_tickers = batch.select("ticker").distinct()
            previous_state = self._tickers.read(
                batch_no, lambda df: semi_join(df, batch_tickers)
            )
            batch = previous_state.select("ticker", inline("tail")).unionByName(batch)
        self._tickers.put(self._summarise(batch), batch_no)

    def _summarise(self, bars: DataFrame) -> DataFrame:
        recency_rank = row_number().over(window_by_date("ticker").orderBy(desc("date")))
        latest_bars = latest_per_key(bars, SORT_KEY, DELIVERY_ORDER)
        tail_bars = latest_bars.withColumn("age", recency_rank).filter(
            col("age") <= TAIL_BARS
        )
        summary = latest_metrics(tail_bars, tail=collect_list(struct(*self._BAR)))
        return summary.drop("bars", "rsi14")

    def result(self) -> DataFrame:
        return self._tickers.read().drop("tail")
