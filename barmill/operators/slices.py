"""Skew-resistant window functions over unbounded groups, such as all deliveries of one bar.

A window processes each group in a single task. Here large groups are first range-partitioned into
buckets of roughly equal size. The window runs within each bucket, and a summary with one row per
bucket supplies the aggregate of the preceding buckets. Boundaries are sampled randomly, as in a
sample sort. They only balance the load: every row is processed, and the result is the same for
any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barmill.functions.frames import preceding_window
from barmill.session import checkpoint_with_count

ROWS_PER_BUCKET = 50_000

# Bounds all broadcasts here: the boundaries, and summaries with at most three rows per boundary.
MAX_BOUNDARIES = 20_000

# Sampling several rows per boundary makes bucket sizes more even.
_SAMPLES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class SlicedGroups:
    """Rows grouped by ``keys`` in ``order``; if ``is_cut``, ``_slice`` buckets the large groups."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int = ROWS_PER_BUCKET,
    ) -> "SlicedGroups":
        """Split large groups into buckets. Keys must be non-null; ``order`` must have no ties."""
        sort_key = struct(*order)
        boundaries = _compute_bucket_boundaries(rows, keys, sort_key, slice_rows)
        if boundaries is None:
            return cls(rows, keys, order, is_cut=False)
        bucketed = rows.join(broadcast(boundaries), list(keys), "left").select(
            *rows.columns, _count_boundaries_below(sort_key).alias("_slice")
        )
        return cls(bucketed, keys, order, is_cut=True)

    def with_max_before(self, **values: Column) -> "SlicedGroups":
        """Add the maximum of each value over the group's preceding rows, or null if there are none.

        To get the previous row, pass a struct that starts with the order columns.
        """
        return self._with_before(values, F.max, greatest)

    def with_count_before(self, **conditions: Column) -> "SlicedGroups":
        """Add the number of preceding rows in the group that meet each condition."""
        flags = {name: condition.cast("long") for name, condition in conditions.items()}
        summed = self._with_before(
            flags, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )
        return replace(summed, rows=summed.rows.fillna(0, list(flags)))

    def result(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal bucket column."""
        return self.rows.drop("_slice")

    def _with_before(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "SlicedGroups":
        partition_cols = [*self.keys, "_slice"] if self.is_cut else list(self.keys)
        prior_rows = preceding_window(
            Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        rows = self.rows.withColumns(
            {name: aggregate(value).over(prior_rows) for name, value in values.items()}
        )
        if not self.is_cut:
            return replace(self, rows=rows)

        prior_buckets = preceding_window(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        prefix_aggs = struct(
            *(aggregate(name).over(prior_buckets).alias(name) for name in values)
        )
        summary = (
            self.rows.filter(col("_slice").isNotNull())
            .groupBy(*partition_cols)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(*partition_cols, prefix_aggs.alias("_carried"))
        )
        totals = {name: combine(col(name), col("_carried")[name]) for name in values}
        rows = rows.join(broadcast(summary), partition_cols, "left").withColumns(totals)
        return replace(self, rows=rows.select(*self.rows.columns, *values))


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: str,
    slice_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``place`` (ascending rank by ``value_col`` in the group) and ``group_rows`` (its size).

    Rows equal to a boundary get their own bucket. They all share one rank, so they can be salted
    across tasks by a hash of ``spread_by``, which avoids skew when most rows tie on one value.
    """
    boundaries = _compute_bucket_boundaries(rows, keys, col(value_col), slice_rows)
    group_window = Window.partitionBy(*keys)
    if boundaries is None:
        rank = F.rank().over(group_window.orderBy(value_col)).cast("long")
        return rows.withColumns(
            {"place": rank, "group_rows": F.count("*").over(group_window)}
        )

    is_on_boundary = get("_cuts", "_below").eqNullSafe(col(value_col))
    bucketed = (
        rows.join(broadcast(boundaries), list(keys), "left")
        .withColumn("_below", _count_boundaries_below(col(value_col)))
        .select(
            *rows.columns,
            (2 * col("_below") + is_on_boundary.cast("int")).alias("_slice"),
            when(is_on_boundary, pmod(xxhash64(spread_by), size("_cuts"))).alias(
                "_salt"
            ),
        )
    )
    summary = (
        bucketed.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            F.sum("count")
            .over(preceding_window(group_window.orderBy("_slice")))
            .alias("_lower"),
            F.sum("count").over(group_window).alias("_total"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_slice", "_salt")
    return bucketed.join(broadcast(summary), [*keys, "_slice"], "left").select(
        *rows.columns,
        (
            F.rank().over(bucket_window.orderBy(value_col)) + coalesce("_lower", lit(0))
        ).alias("place"),
        coalesce("_total", F.count("*").over(bucket_window)).alias("group_rows"),
    )


def _compute_bucket_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, slice_rows: int
) -> DataFrame | None:
    """Return checkpointed, sorted boundaries (``_cuts``) per large group; None if none is large."""
    row_count = rows.count()
    if row_count < 2 * slice_rows:
        return None
    step = min(_SAMPLES_PER_BOUNDARY, slice_rows)
    fraction = step / max(slice_rows, 2 * row_count / MAX_BOUNDARIES)
    sampled = rows.select(*keys, sort_key.alias("_position")).sample(fraction, seed=0)
    every_nth_sample = F.filter("_drawn", lambda _, index: index % step == step - 1)
    boundaries, large_group_count = checkpoint_with_count(
        sampled.limit(MAX_BOUNDARIES * step)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_drawn"))
        .filter(size("_drawn") >= 2 * step)
        .select(*keys, every_nth_sample.alias("_cuts"))
    )
    return boundaries if large_group_count else None


def _count_boundaries_below(sort_key: Column) -> Column:
    """Count the boundaries below ``sort_key`` by binary search; null if ``_cuts`` is null."""
    strides = expr(
        "transform(sequence(int(log2(size(_cuts) + 0.5)), 0), b -> shiftleft(1, b))"
    )

    def advance(count: Column, stride: Column) -> Column:
        is_below = get("_cuts", count + stride - 1) < sort_key
        return when(is_below, count + stride).otherwise(count)

    return when(col("_cuts").isNotNull(), F.aggregate(strides, lit(0), advance))
