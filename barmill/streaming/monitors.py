"""Streaming jobs that monitor feed quality, run completeness and vendor outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    when,
)

from barmill.functions.frames import expanding_window
from barmill.functions.rules import is_valid_bar, build_violation_conditions
from barmill.operators.merge import latest_per_key, lookup_join, semi_join
from barmill.quality.gate import CHECKS
from barmill.session import checkpoint
from barmill.storage.changes import ChangeLog
from barmill.storage.dataset import Dataset
from barmill.streaming.jobs import StreamJob


class QualityMonitor(StreamJob):
    """Counts data quality violations in hourly ``fetched_at`` windows, with one state row each."""

    name = "quality_monitor"
    output_mode = "complete"
    state_partitions = 2

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._hours = Dataset(spark, f"{self.root}/quality_hours")

    def plan(self, *streams: DataFrame) -> DataFrame:
        (bars,) = streams
        counters = {check.verdict: check.counter for check in CHECKS}
        hourly_counts = bars.groupBy(F.window("fetched_at", "1 hour")).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(counters[rule])
                for rule, condition in build_violation_conditions().items()
            ),
            count_if(~is_valid_bar()).alias("bad_rows"),
        )
        return hourly_counts.select(
            col("window.start").alias("window_start"), "*"
        ).drop("window")

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self._hours.replace(batch)

    def result(self) -> DataFrame:
        return self._hours.read()


class CompletenessMonitor(StreamJob):
    """Compares each run's requested tickers with the bars fetched within ``deadline`` of its start.

    Requests and bars can arrive in either order and arbitrarily late, so a stream-stream join
    would have to keep every bar in state indefinitely. Instead, bars are aggregated to counts per
    download before being stored, and each batch republishes the status of the runs it affects.
    """

    name = "completeness_monitor"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deadline: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(spark, root)
        self._deadline = deadline
        self._events = Dataset(spark, f"{self.root}/run_events")
        self._statuses = Dataset(spark, f"{self.root}/run_statuses")

    def plan(self, *streams: DataFrame) -> DataFrame:
        requests, bars = streams
        requested = requests.selectExpr(
            "run_id", "triggered_at", "explode_outer(tickers) AS ticker"
        )
        fetched = bars.select("run_id", "ticker", "fetched_at")
        return requested.unionByName(fetched, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        counts = batch.groupBy(*batch.columns).agg(count("fetched_at").alias("bars"))
        bounds = Observation()
        observed = counts.observe(
            bounds, F.min("run_id").alias("low"), F.max("run_id").alias("high")
        )
        affected_runs = (
            self._events.append_batch(observed, batch_no).select("run_id").distinct()
        )
        # Run ids increase over time, so this filter lets the scan skip old files by min/max stats.
        in_id_range = col("run_id").between(
            bounds.get.get("low"), bounds.get.get("high")
        )
        statuses = self._statuses_of(
            affected_runs, self._events.read().filter(in_id_range)
        )
        self._statuses.append_batch(
            statuses.withColumn("batch_no", lit(batch_no)), batch_no
        )

    def _statuses_of(self, runs: DataFrame, events: DataFrame) -> DataFrame:
        is_request = col("triggered_at").isNotNull()
        run_starts = (
            events.filter(is_request)
            .groupBy("run_id")
            .agg(F.max("triggered_at").alias("start"))
            .join(runs, "run_id")
        )
        is_on_time = col("fetched_at").between(
            col("start"), col("start") + self._deadline
        )
        is_requested_ticker = col("is_asked") & col("ticker").isNotNull()
        return (
            lookup_join(
                events, run_starts, ["run_id"], spread_by=["ticker", "fetched_at"]
            )
            .filter(is_request | is_on_time)
            .groupBy("run_id", "ticker")
            .agg(
                bool_or(is_request).alias("is_asked"),
                F.sum("bars").alias("bars"),
                F.max("fetched_at").alias("fetched_at"),
            )
            .groupBy("run_id")
            .agg(
                count_if(is_requested_ticker).cast("int").alias("requested"),
                count_if(is_requested_ticker & (col("bars") > 0))
                .cast("int")
                .alias("delivered"),
                F.sum("bars").alias("timely_bars"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
            .withColumn("complete", expr("requested > 0 AND requested = delivered"))
        )

    def result(self) -> DataFrame:
        return latest_per_key(self._statuses.read(), ["run_id"], ["batch_no"]).drop(
            "batch_no"
        )


class OutageMonitor(StreamJob):
    """Sessionises failed downloads into episodes of the same failure recurring within ``max_gap``.

    A session window would keep all of an outage's tickers in one state row. Instead, failures are
    counted per ticker and time slot of length ``max_gap``. A slot never spans two episodes, so
    episodes are derived from the slots, whose number per failure type and day is fixed. Each batch
    recomputes only the episodes that overlap or adjoin its slots. An episode that was merged into
    another is written as a tombstone with ``files = 0``.
    """

    name = "outage_monitor"

    _EPISODE = ("failure", "started_at")

    def __init__(
        self, spark: SparkSession, root: str, max_gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, root)
        self._max_gap = max_gap
        self._counts = Dataset(spark, f"{self.root}/failure_counts")
        self._episodes = ChangeLog(spark, f"{self.root}/outages", self._EPISODE)

    def plan(self, *streams: DataFrame) -> DataFrame:
        (files,) = streams
        slot = self._slot("fetched_at").alias("slot")
        failed = files.filter(col("failure").isNotNull())
        return failed.select("failure", "ticker", "fetched_at", slot)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        counts = batch.groupBy("failure", "slot", "ticker").agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("files"),
        )
        slots = (
            self._counts.append_batch(counts, batch_no)
            .select("failure", "slot")
            .distinct()
        )
        if not self._episodes.dataset.exists():
            self._episodes.put(self._episodes_of(self._counts.read()), batch_no)
            return
        padded_slots = self._slots_of(
            self._episodes.read(batch_no).filter("files > 0"), margin=1
        )
        stale = checkpoint(semi_join(padded_slots, slots).drop("slot").distinct())
        slots = checkpoint(
            slots.union(self._slots_of(stale).select(*slots.columns)).distinct()
        )
        low, high = slots.agg(F.min("slot"), F.max("slot")).first()
        slot_counts = semi_join(
            self._counts.read().filter(col("slot").between(low, high)), slots
        )
        changes = self._episodes_of(slot_counts).unionByName(
            stale.withColumn("files", lit(0))
        )
        self._episodes.put(latest_per_key(changes, self._EPISODE, ["files"]), batch_no)

    def _slot(self, time_col: str) -> Column:
        seconds = expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', {time_col})"
        )
        return floor(seconds / self._max_gap.total_seconds())

    def _slots_of(self, episodes: DataFrame, margin: int = 0) -> DataFrame:
        slot_range = sequence(
            self._slot("started_at") - margin, self._slot("ended_at") + margin
        )
        return episodes.withColumn("slot", explode(slot_range))

    def _episodes_of(self, counts: DataFrame) -> DataFrame:
        window = Window.partitionBy("failure").orderBy("slot")
        is_within_gap = col("first_at") <= lag("last_at").over(window) + self._max_gap
        slots = (
            counts.groupBy("failure", "slot")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("start", when(is_within_gap, None).otherwise(col("first_at")))
            .select(
                "failure",
                "slot",
                F.max("start").over(expanding_window(window)).alias("started_at"),
            )
        )
        return (
            lookup_join(counts, slots, ["failure", "slot"], spread_by=["ticker"])
            .groupBy("failure", "started_at")
            .agg(
                F.max("last_at").alias("ended_at"),
                F.sum("files").alias("files"),
                count_distinct("ticker").alias("tickers"),
            )
        )

    def result(self) -> DataFrame:
        return self._episodes.read().filter("files > 0")
