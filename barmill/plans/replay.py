"""Bulk replay of multiple runs.

A run's status depends only on its own batch, and each key is last-write-wins. A month of runs can
therefore be replayed with a few aggregations instead of thousands of sequential upserts.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when

from barmill.functions.frames import window_by_date, whole
from barmill.functions.numbers import overflows
from barmill.functions.text import first_matching_label
from barmill.indicators.metrics import with_metrics
from barmill.indicators.series import relative_change
from barmill.operators.merge import latest_per_key, lookup_join
from barmill.operators.shares import repartition_by_size, sized_tasks
from barmill.plans.runs import Status
from barmill.quality import gate
from barmill.schemas import BAR_COLUMNS, KEY, SORT_KEY, STORED_RATIO
from barmill.session import cached
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.months import month
from barmill.warehouse.tables import KeyedTable

_REACHED_RAW = (Status.MART_FAILED.value, Status.LOADED.value)
_REACHED_MART = (Status.LOADED.value,)


def batch_statuses(feed: DataFrame) -> DataFrame:
    """Return ``run_id``, ``status`` and ``extracted_rows`` for each run that delivered rows.

    If the closes fit the raw table, only returns need an overflow check for the mart: an average
    is at most the largest close, and a volatility is below the largest return.
    """
    close = col("close")
    daily_return = relative_change(
        close, lag(close).over(window_by_date("run_id", "ticker"))
    )
    key_counts = gate.counts_per_key(feed, ["run_id"], close=F.max("close"))
    run_counts = gate.sum_counts(
        key_counts.withColumn("daily_return", daily_return),
        ["run_id"],
        huge_returns=count_if(overflows("daily_return", STORED_RATIO)),
    )
    status = first_matching_label(
        {
            Status.REJECTED.value: gate.verdict() != gate.PASSED,
            Status.RAW_FAILED.value: col("unstorable") > 0,
            Status.MART_FAILED.value: col("huge_returns") > 0,
            Status.LOADED.value: lit(True),
        }
    )
    return run_counts.select("run_id", status, "row_count").toDF(
        "run_id", "status", "extracted_rows"
    )


def run_log(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the status and the extracted and loaded row counts of each requested run."""
    runs = requests.select("run_id").join(batch_statuses(feed), "run_id", "left")
    loaded_counts = {
        name: when(col("status").isin(*statuses), col("extracted_rows")).otherwise(0)
        for name, statuses in (("raw_rows", _REACHED_RAW), ("mart_rows", _REACHED_MART))
    }
    return runs.fillna(
        {"status": Status.NO_DATA.value, "extracted_rows": 0}
    ).withColumns(loaded_counts)


def replay(warehouse: Warehouse, feed: DataFrame) -> None:
    """Load the raw and mart tables as if the feed's runs had been applied sequentially.

    Each row's ``delivery_id`` is the run that wrote it, and ``run_log`` in the audit layer records
    every run's status. A single aggregation by key finds the latest run for both tables.
    """
    row_count = feed.count()
    observation = Observation()

    def select_batches(
        statuses: DataFrame, allowed_statuses: tuple[str, ...]
    ) -> DataFrame:
        mart_run = when(col("status").isin(*_REACHED_MART), col("run_id")).alias(
            "mart_run"
        )
        runs = statuses.filter(col("status").isin(*allowed_statuses)).select(
            "run_id", mart_run
        )
        rows = lookup_join(
            feed, runs, ["run_id"], ["bar_id"], size=observation.get.get("runs")
        )
        return rows.select(*BAR_COLUMNS, col("run_id").alias("delivery_id"), "mart_run")

    def upsert_validated(
        table: KeyedTable, rows: DataFrame, month_counts: dict[str, int]
    ) -> None:
        """Upsert without rechecking constraints, which the run statuses already guarantee."""
        table.upsert(rows if month_counts else None, checked_sizes=month_counts)

    with sized_tasks(feed.sparkSession, row_count):
        observed_statuses = batch_statuses(feed).observe(
            observation, count("*").alias("runs")
        )
        statuses = warehouse.audit("run_log").replace(observed_statuses)
        latest = latest_per_key(
            select_batches(statuses, _REACHED_RAW),
            SORT_KEY,
            ["delivery_id"],
            deliveries=count("*"),
            mart_run=F.max("mart_run"),
            mart_deliveries=count("mart_run"),
        )
        with cached(latest):
            raw_counts, mart_counts = _count_keys_per_month(latest)
            upsert_validated(warehouse.raw, latest, raw_counts)
            bars = select_batches(statuses, _REACHED_MART)
            metrics = _compute_final_metrics(
                bars, latest, row_count + sum(mart_counts.values())
            )
            upsert_validated(warehouse.mart, metrics, mart_counts)


def _count_keys_per_month(latest: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Count the keys per month to be written to the raw table and to the mart."""
    month_counts = sorted(
        latest.groupBy(month()).agg(count("*"), count("mart_run")).collect()
    )
    return (
        {str(month_id): raw_count for month_id, raw_count, _ in month_counts},
        {
            str(month_id): mart_count
            for month_id, _, mart_count in month_counts
            if mart_count
        },
    )


def _compute_final_metrics(bars: DataFrame, latest: DataFrame, size: int) -> DataFrame:
    """Compute each key's metrics from the batch of its ``mart_run`` in ``latest``.

    ``size`` is an upper bound on the combined row count of both inputs. Series that later runs
    fully overwrite are skipped. The keys are unioned with the closes as marker rows, reusing the
    sort that the metrics already need; a join would shuffle both sides again.
    """
    series_keys = ["delivery_id", "ticker"]
    closes = bars.select("delivery_id", *KEY, "close")
    markers = latest.filter(col("mart_run").isNotNull()).selectExpr(
        "mart_run AS delivery_id", *KEY, "mart_deliveries AS deliveries"
    )
    unioned = repartition_by_size(
        closes.unionByName(markers, allowMissingColumns=True), size, *series_keys
    )
    same_day_window = window_by_date(*series_keys).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    marked = unioned.select(
        *closes.columns,
        F.max("deliveries").over(same_day_window).alias("deliveries"),
        count("deliveries")
        .over(whole(window_by_date(*series_keys)))
        .alias("lasting_rows"),
    )
    metric_inputs = marked.filter("close IS NOT NULL AND lasting_rows > 0").drop(
        "lasting_rows"
    )
    return with_metrics(metric_inputs, keys=series_keys).filter(
        col("deliveries").isNotNull()
    )
