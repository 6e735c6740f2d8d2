"""DataFrame helpers shared by the corpus operators.

Each operator returns its input columns followed by its result columns. Internally, the input row is
wrapped in a single ``doc`` struct so that input columns cannot collide with intermediate columns.
A result column replaces any input column of the same name.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    length,
    lower,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from barmill.llm.texts import slice_batches
from barmill.session import new_temp_path, ship_to_executors

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_TASKS = 100_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def wrap_docs(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct."""
    return docs.select(struct("*").alias("doc"))


def unwrap_docs(df: DataFrame, *result_names: str, **result_cols: Column) -> DataFrame:
    """Select the fields of ``doc``, followed by the result columns given by name or expression."""
    result_cols = {
        name.rpartition(".")[2]: col(name) for name in result_names
    } | result_cols
    passthrough_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_cols
    ]
    result_struct = struct(
        *(column.alias(name) for name, column in result_cols.items())
    )
    combined = df.select("doc", result_struct.alias("results"))
    return combined.select(
        *(col("doc")[name].alias(name) for name in passthrough_names), "results.*"
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in ``doc`` and add a non-null ``doc_key`` built from its id and text hash."""
    key = struct(
        col("doc.doc_id").alias("doc_id"), xxhash64("doc.text").alias("text_hash")
    )
    return wrap_docs(docs).withColumn("doc_key", key)


def assign_row_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows as ``doc`` with a unique ``row`` id, and the total text size in bytes.

    The rows are materialised in the shared directory so that ids are stable across task retries.
    """
    observation = Observation()
    df = wrap_docs(docs).withColumn("row", monotonically_increasing_id())
    df = materialise(
        df.observe(observation, F.sum(octet_length("doc.text")).alias("size"))
    )
    return df, observation.get.get("size") or 0


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, Parquet offers columnar compression and partial reads. Upstream shuffle
    files are released immediately, so a job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``materialise`` wrapper whose staging directories are deleted on exit."""
    staging_dirs = []

    def stage(df: DataFrame) -> DataFrame:
        staging_dirs.append(new_temp_path(spark, "stage"))
        return materialise(df, staging_dirs[-1])

    try:
        yield stage
    finally:
        for staging_dir in staging_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(text_col: str = "doc.text") -> Column:
    """Cast text to a binary ``text`` column, so that even invalid UTF-8 can be passed to Python."""
    return col(text_col).cast("binary").alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def apply_text_udf(
    batch_fn: Callable[[pa.RecordBatch], dict], schema: str, **columns: Column | str
) -> Column:
    """Apply ``batch_fn`` to size-bounded batches of ``columns`` and return a struct column."""
    names = list(columns)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch(list(arrays), names)])
        results = [
            pa.record_batch(batch_fn(batch)).to_struct_array() for batch in batches
        ]
        return pa.concat_arrays(results)

    return arrow_udf(ship_to_executors(apply), schema)(*columns.values())


def group_by_partition_id(
    df: DataFrame, id_col: str, num_partitions: int
) -> GroupedData:
    """Group ``df`` by an integer id below ``num_partitions``, with one task per group.

    Hash partitioning would skew the load by assigning several groups to some tasks. Groups only
    share a task when there are more than ``_MAX_TASKS`` of them.
    """
    with_int_ids = df.withColumn(id_col, col(id_col).cast("int"))
    return with_int_ids.repartitionById(
        min(num_partitions, _MAX_TASKS), id_col
    ).groupBy(id_col)
