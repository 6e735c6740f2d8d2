"""Price history adjustments for corporate actions: splits, dividends and symbol changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    max_by,
    product,
    when,
)

from barmill.functions.frames import preceding_window, window_by_date, expanding_window
from barmill.functions.numbers import finite_or_null
from barmill.indicators.series import TICKS_PER_UNIT, filter_positive_closes
from barmill.operators.graphs import resolve_chains
from barmill.operators.merge import latest_per_key
from barmill.operators.shares import repartition_by_size
from barmill.schemas import KEY, SORT_KEY, VALUES


def _join_corporate_actions(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Return positive closes with their ``previous`` close, ``split_ratio`` and ``dividend``.

    Actions are deduplicated to the latest valid record per ticker, date and kind. Each applies to
    the first bar on or after its ex-date. To avoid a range join, actions and bars are unioned,
    sorted and grouped by the number of preceding bars. Actions after a ticker's last bar produce
    one extra row with a null close. Both inputs are counted eagerly to size the partitions.
    """
    latest_actions = (
        actions.filter(col("ex_date").isNotNull() & (finite_or_null("amount") > 0))
        .filter(col("kind").isin("split", "dividend"))
        .groupBy("ticker", col("ex_date").alias("date"), "kind")
        .agg(max_by("amount", "action_id").alias("amount"))
    )

    def get_action_amount(kind: str, default: float) -> Column:
        applies = (col("kind") == kind) & (col("bars_before") > 0)
        return when(applies, col("amount")).otherwise(default)

    bars = filter_positive_closes(prices).select(
        *KEY, col("close").cast("double"), "adj_close"
    )
    events = bars.unionByName(latest_actions, allowMissingColumns=True)
    event_window = window_by_date("ticker").orderBy(
        "date", col("close").asc_nulls_first()
    )
    return (
        repartition_by_size(events, prices.count() + actions.count(), "ticker")
        .withColumn("bars_before", count("close").over(preceding_window(event_window)))
        .groupBy("ticker", "bars_before")
        .agg(
            F.max("date").alias("date"),
            F.max("close").alias("close"),
            F.max("adj_close").alias("adj_close"),
            product(get_action_amount("split", 1.0)).alias("split_ratio"),
            F.sum(get_action_amount("dividend", 0.0)).alias("dividend"),
        )
        .withColumn("previous", lag("close").over(window_by_date("ticker")))
    )


def total_returns(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute split- and dividend-adjusted returns and a total return index with base 100."""
    growth = expr("(close * split_ratio + dividend) / previous")
    cumulative_growth = coalesce(
        product(growth).over(expanding_window(window_by_date("ticker"))), lit(1.0)
    )
    bars = _join_corporate_actions(prices, actions).filter(col("close").isNotNull())
    return bars.select(
        *KEY,
        "split_ratio",
        "dividend",
        (growth - 1).alias("total_return"),
        (100 * cumulative_growth).alias("index_level"),
    )


def adjusted_closes(
    prices: DataFrame,
    actions: DataFrame,
    as_of: date | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Back-adjust each close for later actions and compare it with the stored adjusted close.

    Includes actions with an ex-date on or before ``as_of`` (default: all), even after the last bar.
    Runs rewrite only their own window, so a stored adjusted close misses actions since its last
    write. It is ``stale`` if it differs by more than the relative ``tolerance`` plus one tick.
    Dividends greater than or equal to the previous close are ignored as invalid.
    """
    adjustment_factor = expr(
        "if(dividend < previous, 1 - dividend / previous, 1) / split_ratio"
    )
    later_bars_window = preceding_window(window_by_date("ticker").orderBy(desc("date")))
    restated = col("close") * coalesce(
        product(adjustment_factor).over(later_bars_window), lit(1.0)
    )
    max_difference = tolerance * col("restated") + 1 / TICKS_PER_UNIT
    return (
        _join_corporate_actions(
            prices, actions.filter(col("ex_date") <= as_of) if as_of else actions
        )
        .select(*KEY, "adj_close", restated.alias("restated"))
        .filter(col("restated").isNotNull())
        .withColumn("stale", F.abs(col("adj_close") - col("restated")) > max_difference)
    )


def resolve_current_symbols(changes: DataFrame) -> DataFrame:
    """Map each former symbol to its current symbol and the number of renames between them.

    Uses the latest change per symbol. Both values are null if the rename chain is ``cyclic``.
    """
    edges = (
        changes.filter(col("new_ticker") != col("old_ticker"))
        .groupBy(col("old_ticker").alias("node"))
        .agg(max_by("new_ticker", "change_id").alias("target"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS old_ticker",
        "end AS current_ticker",
        "int(hops) AS hops",
        "end IS NULL AS cyclic",
    )


def resolve_symbols_with_bar_counts(changes: DataFrame, prices: DataFrame) -> DataFrame:
    """Resolve current symbols and count the bars still stored under each former symbol."""
    bar_counts = prices.groupBy("ticker").count().toDF("old_ticker", "stored_bars")
    return (
        resolve_current_symbols(changes)
        .join(bar_counts, "old_ticker", "left")
        .fillna(0, ["stored_bars"])
    )


def merge_renamed_histories(changes: DataFrame, prices: DataFrame) -> DataFrame:
    """Remap all bars to their current symbols, keeping the original symbol in ``stored_as``.

    Deduplicates by current symbol and date, preferring the fewest renames to the current symbol,
    then the highest id. Symbols with cyclic rename chains are left unchanged.
    """
    symbol_mapping = resolve_current_symbols(changes).withColumnRenamed(
        "old_ticker", "ticker"
    )
    renamed = prices.join(symbol_mapping, "ticker", "left").selectExpr(
        "date",
        "coalesce(current_ticker, ticker) AS ticker",
        "ticker AS stored_as",
        *VALUES,
        "-coalesce(hops, 0) AS recency",
        "id",
    )
    return latest_per_key(renamed, SORT_KEY, ["recency", "id"]).drop("recency", "id")
