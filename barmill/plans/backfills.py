"""Backfills: detecting the date ranges to reload and loading partially invalid history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    max_by,
    when,
)

from barmill.functions.frames import window_by_date, expanding_window
from barmill.functions.numbers import to_decimal
from barmill.quality import gate
from barmill.schemas import KEY, STORED_PRICE
from barmill.session import cached
from barmill.sources import vendor_files
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.loads import rebuild_mart
from barmill.windows import LOOKBACK_DAYS


def find_backfill_ranges(
    bars: DataFrame, stored: DataFrame, cutoff_date: date, max_gap_days: int = 30
) -> DataFrame:
    """Find per-ticker ranges before ``cutoff_date`` where the stored close is missing or differs.

    Dates at most ``max_gap_days`` apart share a range. ``end_date`` is exclusive, as in a backfill,
    and ``warmup_start`` is the start of the lookback period that the range's metrics need.
    """
    vendor_closes = bars.filter(
        col("close").isNotNull() & (col("date") < cutoff_date)
    ).select(*KEY, to_decimal("close", STORED_PRICE).alias("vendor_close"))
    stored_closes = stored.select(*KEY, "close", lit(True).alias("is_stored"))
    closes_match = coalesce(col("vendor_close") == col("close"), lit(False))
    window = window_by_date("ticker")
    gap = col("gap")
    is_stored = col("is_stored").isNotNull()
    is_range_start = gap.isNull() | (gap > max_gap_days)
    return (
        vendor_closes.join(stored_closes, list(KEY), "left")
        .filter(~closes_match)
        .withColumn("gap", datediff("date", lag("date").over(window)))
        .filter(~gap.eqNullSafe(0))
        .withColumn(
            "start_date",
            F.max(when(is_range_start, col("date"))).over(expanding_window(window)),
        )
        .groupBy("ticker", "start_date")
        .agg(
            date_add(F.max("date"), 1).alias("end_date"),
            date_sub("start_date", LOOKBACK_DAYS).alias("warmup_start"),
            count_if(~is_stored).alias("missing_bars"),
            count_if(is_stored).alias("changed_bars"),
        )
    )


def load_valid_tickers(
    warehouse: Warehouse, files: DataFrame, tickers: DataFrame
) -> None:
    """Load all vendor history, applying the quality gate to each ticker separately.

    Writes ``ticker_outcomes`` and ``quarantined_bars`` (all bars of failing tickers) to the audit
    layer. Metrics of passing tickers are recomputed over their full stored history.
    """
    extracted = vendor_files.extract(files, tickers).withColumnRenamed(
        "file_id", "delivery_id"
    )
    with cached(extracted) as bars:
        counts = gate.violation_counts(bars, ["ticker"])
        outcomes = warehouse.audit("ticker_outcomes").replace(
            tickers.select("ticker")
            .distinct()
            .join(counts, "ticker", "left")
            .select("ticker", gate.verdict(must_be_storable=True).alias("outcome"))
            .replace({"empty": "skipped", gate.PASSED: "loaded"}, subset="outcome")
        )
        is_loaded = col("outcome") == "loaded"
        warehouse.audit("quarantined_bars").replace(
            bars.join(outcomes.filter(~is_loaded), "ticker")
        )
        warehouse.raw.upsert(
            bars.join(outcomes.filter(is_loaded), "ticker", "left_semi")
        )
    rebuild_mart(warehouse, outcomes.filter(is_loaded))


def ticker_summary(warehouse: Warehouse) -> DataFrame:
    """Report each ticker's outcome, row counts and latest ``ma30`` after ``load_valid_tickers``."""
    tables = {
        "quarantined_rows": warehouse.audit("quarantined_bars").read().select("ticker"),
        "raw_rows": warehouse.raw.read().select("ticker"),
        "mart_rows": warehouse.mart.read().select(*KEY, "ma30"),
    }
    rows = warehouse.audit("ticker_outcomes").read()
    for name, table in tables.items():
        tagged = table.withColumn("counts_as", lit(name))
        rows = rows.unionByName(tagged, allowMissingColumns=True)
    return (
        rows.groupBy("ticker")
        .agg(
            F.max("outcome").alias("outcome"),
            *(count_if(col("counts_as") == name).alias(name) for name in tables),
            max_by("ma30", "date").alias("last_ma30"),
        )
        .filter(col("outcome").isNotNull())
    )
