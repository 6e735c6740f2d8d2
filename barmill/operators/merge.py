"""Skew-resistant aggregations and joins by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from barmill.session import checkpoint_with_count

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 50_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, preserving its null values.

    Nulls in ``order_by`` rank lowest. ``aggregates`` are computed over all rows of a key and
    replace columns of the same name. Using an aggregation instead of a window allows map-side
    partial aggregation, so even a hot key shuffles only one row per task.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    aggregated = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated.select(
        *(f"_latest.{name}" if name in value_cols else name for name in columns)
    )


def full_outer_join_all(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Combine ``tables`` into one row per key, with nulls where a table lacks the key.

    For tables with unique keys, this is equivalent to a full outer join but needs only one shuffle.
    """
    unioned = reduce(
        lambda acc, other: acc.unionByName(other, allowMissingColumns=True), tables
    )
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, ``size``, is within the limit."""
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table with few rows per key, salting the hot keys.

    Each hot key gets salts in proportion to its row count, assigned by hashing ``spread_by``. Only
    the hot keys' rows in ``other`` are replicated. ``weight`` is the relative processing cost of a
    row. Passing the row count of ``rows`` as ``size`` skips hot key detection for small inputs. If
    there are too many hot keys to broadcast, the least skewed are left unsalted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat the other table's rows")
    if size is not None and size * weight <= ROWS_PER_SALT:
        return rows.join(other, list(keys), how)
    hot_keys, hot_key_count = checkpoint_with_count(
        rows.groupBy(*keys)
        .agg(ceil(count("*") * weight / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
    )
    if not hot_key_count:
        return rows.join(other, list(keys), how)
    top_hot_keys = broadcast(
        hot_keys.orderBy(desc("_salts"), *keys).limit(MAX_BROADCAST_ROWS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(top_hot_keys, list(keys), "left").fillna(
            1, ["_salts"]
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salted = add_salt(rows, pmod(xxhash64(*spread_by), col("_salts")))
    replicated = add_salt(other, expr("explode(sequence(0, _salts - 1))"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join to a narrow ``lookup`` table, broadcasting it if small and salting the join otherwise.

    ``lookup`` is counted first, unless ``size`` gives an upper bound on its row count.
    """
    if size is None:
        lookup, size = checkpoint_with_count(lookup)
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def semi_join(
    rows: DataFrame, keys_df: DataFrame, size: int | None = None
) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys_df``, filtering before any shuffle.

    ``keys_df`` is counted unless ``size`` is given, and broadcast if small. Otherwise a fixed-size
    bitmap of its hashes acts as a Bloom filter, dropping most unmatched rows before the exact join.
    """
    keys = keys_df.columns
    if size is None:
        keys_df, size = checkpoint_with_count(keys_df)
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(keys_df), keys, "left_semi")
    key_hash = xxhash64(*keys)
    word = pmod(shiftright(key_hash, 6), lit(MAX_BROADCAST_ROWS)).alias("_word")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(keys_df.groupBy(word).agg(bit_or(mask).alias("_bits")))
    candidates = (
        rows.select("*", word)
        .join(bitmap, "_word")
        .filter(mask.bitwiseAND(col("_bits")) != 0)
    )
    return candidates.drop("_word", "_bits").join(keys_df, keys, "left_semi")
