"""Feed profiling with fixed-size sketches: a single scan, with no shuffle of raw rows or keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from barmill.functions.frames import expanding_window
from barmill.functions.numbers import finite_or_null
from barmill.schemas import KEY, VALUES

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The approximate median's rank error is at most the number of values divided by this.
_MEDIAN_ACCURACY = 1_000

# With this many counters, the error in a ticker's count is below 0.05% of the total row count.
_TRACKED_TICKERS = 10_000

# Pre-merge per-partition sketches into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def _fetch_day() -> Column:
    return col("fetched_at").cast("date").alias("fetch_day")


def _distinct_sketch(*cols: Column | str) -> Column:
    return hll_sketch_agg(xxhash64(*cols), _REGISTER_BITS)


def estimate_distinct_keys(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers, keys and cumulative keys per fetch day.

    The cumulative estimate merges the daily sketches over a window with only one row per day.
    """
    daily_sketches = (
        feed.filter(col("date").isNotNull() & col("ticker").isNotNull())
        .groupBy(_fetch_day())
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("ticker").alias("tickers"),
            _distinct_sketch(*KEY).alias("keys"),
        )
    )
    running_sketch = hll_union_agg("keys").over(
        expanding_window(Window.orderBy("fetch_day"))
    )
    return daily_sketches.select(
        "fetch_day",
        "row_count",
        hll_sketch_estimate("tickers").alias("day_tickers"),
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(running_sketch).alias("keys_so_far"),
    )


def find_frequent_tickers(feed: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return tickers whose estimated row count is at least ``min_share`` of all rows."""
    if min_share < 10 / _TRACKED_TICKERS:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    top_k = int(2 / min_share)
    partial_sketches = (
        feed.filter(col("ticker").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(ticker, {_TRACKED_TICKERS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that an empty feed yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_TICKERS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .toDF("ticker", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def profile_values(feed: DataFrame) -> DataFrame:
    """Profile each value column per fetch day.

    Null and non-null counts, min and max are exact; the median and distinct count are approximate.
    """
    value = col("value")
    unpivoted = feed.select(
        _fetch_day(),
        *(finite_or_null(f"double({name})").alias(name) for name in VALUES),
    ).unpivot("fetch_day", list(VALUES), "column_name", "value")
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
    return unpivoted.groupBy("fetch_day", "column_name").agg(
        count_if(value.isNull()).alias("missing"),
        count(value).alias("present"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias("median_value"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
    )
