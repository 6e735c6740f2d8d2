"""Shared infrastructure for streaming jobs: a file source, checkpointing and replay.

Data can arrive days late and must still be processed, so no job sets a watermark. Spark may rerun a
micro-batch after a crash, so every job's ``process`` is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmill.session import new_temp_path
from barmill.storage.files import Folder

_STARTING = Lock()


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` or any of its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that checkpoint under ``root`` and resume on restart."""

    name: str
    output_mode = "append"
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Write the changes from one micro-batch of ``plan``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as '1 minute'. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _shuffle_partitions(self.spark, self.state_partitions):
            return (
                self.plan(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.root}/progress/{self.name}")
                .foreachBatch(self.process)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions.

    A query copies this setting at startup, which permanently fixes its number of state stores.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _STARTING:
        original_count = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_count)


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], num_deliveries: int = 3
) -> DataFrame:
    """Replay stored tables through a streaming job and return its result.

    ``tables`` holds the job's inputs in order, keyed by ID column name. Rows are hash-partitioned
    by that ID into ``num_deliveries`` deliveries, so they arrive far out of order. The job stops
    after each delivery and resumes from its checkpoint for the next.
    """
    folder = Folder(job.spark, new_temp_path(job.spark, "replay"))
    streams = []
    for id_col, df in tables.items():
        with_delivery = df.withColumn(
            "delivery", pmod(xxhash64(id_col), lit(num_deliveries))
        )
        with_delivery.write.partitionBy("delivery").parquet(
            f"{folder.path}/{id_col}/waiting"
        )
        folder.make(f"{id_col}/inbox")
        streams.append(
            read_inbox(job.spark, f"{folder.path}/{id_col}/inbox", df.schema)
        )

    for delivery in range(num_deliveries):
        for id_col, df in tables.items():
            staging_path = f"{id_col}/waiting/delivery={delivery}"
            if not folder.exists(staging_path):
                df.filter(lit(False)).write.parquet(f"{folder.path}/{staging_path}")
            folder.rename(staging_path, f"{id_col}/inbox/{delivery}")
        job.catch_up(*streams)
    return job.result()
