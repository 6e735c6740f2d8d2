"""A keyed change log for streaming output, where each micro-batch appends only changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barmill.operators.merge import latest_per_key
from barmill.storage.dataset import Dataset


class ChangeLog:
    """A periodically compacted log of upserts by ``keys``; the latest batch takes precedence."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], compact_at: int = 32
    ) -> None:
        self.dataset = Dataset(spark, path)
        self._keys = keys
        self._compact_at = compact_at

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        Pass the running batch's number as ``before`` to exclude its own output on a replay.
        ``key_filter`` runs before the shuffle and must keep or drop all versions of a key together.
        """
        df = self.dataset.read()
        df = df if before is None else df.filter(col("batch_no") < before)
        df = key_filter(df) if key_filter else df
        return latest_per_key(df, self._keys, ["batch_no"]).drop("batch_no")

    def put(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch with one row per key. A replayed batch replaces its previous output."""
        part_name = f"batch-{batch_no}"
        parts = self.dataset.version().parts
        if part_name not in parts and len(parts) >= self._compact_at:
            self.dataset.replace(
                latest_per_key(self.dataset.read(), self._keys, ["batch_no"])
            )
        self.dataset.append(
            df.withColumn("batch_no", lit(batch_no).cast("long")), part_name
        )
