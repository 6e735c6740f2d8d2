"""Row-level feed diagnostics that supplement the quality gate's aggregate counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from barmill.functions.rules import (
    is_valid_bar,
    build_violation_conditions,
    filter_valid_bars,
    with_finite_prices,
)
from barmill.functions.text import all_matching_labels
from barmill.operators.merge import lookup_join
from barmill.schemas import KEY, VALUES
from barmill.warehouse.specs import RAW

_BATCH_KEY = ("run_id", *KEY)


def find_storage_violations(feed: DataFrame) -> DataFrame:
    """Return one row for each value that violates a raw table constraint."""
    violations = (
        when(is_violated, lit(list(name)))
        for name, is_violated in RAW.violations().items()
    )
    return (
        feed.filter(RAW.is_unstorable())
        .withColumn("found", explode(array_compact(array(*violations))))
        .selectExpr(
            "bar_id", "found[0] AS column_name", "found[1] AS violation", "run_id"
        )
    )


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Find keys duplicated within a run, with the number of distinct versions of each bar."""
    return (
        with_finite_prices(feed)
        .groupBy(*_BATCH_KEY)
        .agg(
            (count("*") - 1).alias("surplus"),
            count_distinct(struct(*VALUES)).alias("versions"),
            F.max("bar_id").alias("last_bar_id"),
        )
        .filter(col("surplus") > 0)
    )


def with_rejection_reasons(feed: DataFrame) -> DataFrame:
    """Add ``reasons``: all of a row's violations, 'duplicate' if it is superseded, otherwise null.

    The last valid row per key in a run is accepted. Only duplicate keys are joined back, so the
    feed itself is usually not shuffled.
    """
    duplicate_keys = (
        filter_valid_bars(feed)
        .groupBy(*_BATCH_KEY)
        .agg(F.max("bar_id").alias("last_bar_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_superseded = col("bar_id") < col("last_bar_id")
    reasons = when(
        ~is_valid_bar(), all_matching_labels(build_violation_conditions())
    ).when(is_superseded, "duplicate")
    joined = lookup_join(
        feed, duplicate_keys, _BATCH_KEY, spread_by=["bar_id"], how="left"
    )
    return joined.select(*feed.columns, reasons.alias("reasons"))
