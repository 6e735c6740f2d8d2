"""Partition sizing by row count, so that the number of tasks scales with the input.

Spark sizes tasks by compressed bytes. Bars take ten times their compressed size in a sort, and
chained windows sort them several times, so a task sized by bytes can need gigabytes of memory.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000

# Approximate compressed shuffle size of a row with a key and one or two prices.
_SHUFFLED_ROW_BYTES = 16

_RESIZING = RLock()


def estimate_partition_count(spark: SparkSession, size: int) -> int:
    """Return the number of partitions needed for ``size`` rows, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK))


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, so that windows over those keys need no further shuffle.

    ``size`` is an estimated row count. It only affects the partition count; no rows are dropped.
    """
    return rows.repartition(estimate_partition_count(rows.sparkSession, size), *keys)


@contextmanager
def sized_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily configure scans and shuffles to use enough partitions for ``size`` rows.

    Intended for aggregations, which must partially aggregate hot keys before the shuffle and so
    cannot start with ``repartition_by_size``. The settings are session-wide, so a lock serialises
    the blocks that change them, and each restores the previous values on exit.
    """
    num_tasks = estimate_partition_count(spark, size)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROWS_PER_TASK
        * _SHUFFLED_ROW_BYTES,
    }
    with _RESIZING, ExitStack() as stack:
        original_conf = spark.conf.getAll
        for name, value in settings.items():
            spark.conf.set(name, value)
            if name in original_conf:
                stack.callback(spark.conf.set, name, original_conf[name])
            else:
                stack.callback(spark.conf.unset, name)
        yield
