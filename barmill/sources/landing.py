"""Union and reconcile the three bar sources: vendor files, JSON batches and the typed feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from barmill.functions.numbers import to_decimal
from barmill.functions.rules import filter_valid_bars, with_finite_prices
from barmill.schemas import BAR_COLUMNS, KEY, STORED_PRICE
from barmill.sources import json_records, vendor_files

SOURCES = ("vendor", "json", "feed")


def union_deliveries(
    files: DataFrame, tickers: DataFrame, batches: DataFrame, feed: DataFrame
) -> DataFrame:
    """Union the bars from all sources, tagged with ``source`` and ``delivery_id``.

    Bars are neither validated nor deduplicated.
    """

    def tag_source(bars: DataFrame, source: str, id_col: str) -> DataFrame:
        return bars.selectExpr(
            f"'{source}' AS source", f"{id_col} AS delivery_id", *BAR_COLUMNS
        )

    json_bars = json_records.extract_bars(json_records.parse_payloads(batches))
    return (
        tag_source(vendor_files.extract(files, tickers), "vendor", "file_id")
        .unionByName(tag_source(json_bars, "json", "batch_id"))
        .unionByName(tag_source(with_finite_prices(feed), "feed", "run_id"))
    )


def find_source_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find keys whose close differs between sources at storage precision.

    The comparison uses each source's latest delivery with a valid, storable close. If the key is
    duplicated within that delivery, the highest close is used.
    """

    def latest_close(source: str) -> Column:
        candidate = when(col("source") == source, struct("delivery_id", "close"))
        return F.max(candidate)["close"].alias(f"{source}_close")

    close_cols = [f"{source}_close" for source in SOURCES]
    return (
        filter_valid_bars(deliveries)
        .withColumn("close", to_decimal("close", STORED_PRICE))
        .dropna(subset="close")
        .groupBy(*KEY)
        .agg(*map(latest_close, SOURCES))
        .filter(greatest(*close_cols) > least(*close_cols))
    )
