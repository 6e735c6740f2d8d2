"""The Relative Strength Index (Wilder, *New Concepts in Technical Trading Systems*, 1978).

RSI is smoothed gains as a percentage of smoothed gains plus losses. Charting tools use the same
smoothing but seed it differently. Seeding only affects the weights of the first price changes, so
one exponentially decayed sum supports every method.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from barmill.functions.frames import window_by_date, expanding_window
from barmill.indicators.series import TICKER_KEYS
from barmill.operators.smoothing import with_decayed_sums

RSI_LENGTH = 14

# When present and non-null, these override the row's own contribution to the smoothed sums.
CARRYOVER_COLUMNS = ("carried_gains", "carried_losses")


class RsiSeed(StrEnum):
    """Seeding method for RSI smoothing.

    ``RECURSIVE`` is seeded with the first change and produces values immediately. ``WILDER`` is
    seeded with the mean of the first ``length`` changes. ``ADJUSTED`` weights each change by age
    only. The last two need a warm-up of ``length`` changes.
    """

    RECURSIVE = "recursive"
    WILDER = "wilder"
    ADJUSTED = "adjusted"

    def weight(self, change_no: Column, length: int) -> Column:
        """Return the initial weight of a series' n-th change, relative to one after warm-up."""
        if self is RsiSeed.RECURSIVE:
            return when(change_no == 1, float(length)).otherwise(1.0)
        if self is RsiSeed.WILDER:
            decay_correction = F.pow(rsi_decay(length), change_no - length)
            return when(change_no < length, decay_correction).otherwise(1.0)
        return lit(1.0)

    def changes_needed(self, length: int) -> int:
        """Return the minimum number of price changes needed to produce a value."""
        return 1 if self is RsiSeed.RECURSIVE else length


def rsi_decay(length: int) -> float:
    """Return the decay factor applied to the smoothed gains and losses per price change."""
    return (length - 1) / length


def gain(change: Column) -> Column:
    """Return ``change`` if it is positive, otherwise 0."""
    return greatest(change, lit(0.0))


def loss(change: Column) -> Column:
    """Return the absolute value of ``change`` if it is negative, otherwise 0."""
    return gain(-change)


def compute_rsi(gains: Column, losses: Column) -> Column:
    """Compute RSI, from 0 to 100; null until the price first moves."""
    return 100 * try_divide(gains, gains + losses)


def smoothing_contributions(
    series_df: DataFrame, seed: RsiSeed, change_no: Column, length: int
) -> list[Column]:
    """Return each ``with_series_columns`` row's contributions to the smoothed gains and losses."""
    weighted_change = col("change") * seed.weight(change_no, length)
    row_terms = zip(CARRYOVER_COLUMNS, (gain(weighted_change), loss(weighted_change)))
    return [
        coalesce(name, term) if name in series_df.columns else term
        for name, term in row_terms
    ]


def with_rsi(
    series_df: DataFrame,
    seeds: Mapping[str, RsiSeed],
    length: int = RSI_LENGTH,
    keys: Sequence[str] = TICKER_KEYS,
) -> DataFrame:
    """Add one RSI column for each ``name: seed`` to the result of ``with_series_columns``.

    Only changes between adjacent non-null prices count; other rows repeat the last value. RSI is
    null for any series with ``length`` rows or fewer.
    """
    change = col("change")
    change_no = col("change_no")
    numbered_df = series_df.withColumn(
        "change_no", count(change).over(expanding_window(window_by_date(*keys)))
    )
    terms, rsi_cols = {}, []
    for name, seed in seeds.items():
        gains, losses = smoothing_contributions(series_df, seed, change_no, length)
        terms[f"{name}_gains"] = (gains, rsi_decay(length))
        terms[f"{name}_losses"] = (losses, rsi_decay(length))
        has_enough_history = (col("series_rows") > length) & (
            change_no >= seed.changes_needed(length)
        )
        rsi = compute_rsi(col(f"{name}_gains"), col(f"{name}_losses"))
        rsi_cols.append(when(has_enough_history, rsi).alias(name))
    return with_decayed_sums(numbered_df, terms, "change_no", keys).select(
        *series_df.columns, *rsi_cols
    )
