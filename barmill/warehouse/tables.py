"""The raw and mart tables as Parquet, partitioned by month, with upserts by date and ticker.

An upsert rewrites only the month partitions that its batch touches. Existing and incoming rows are
shuffled once, directly to the writer tasks, and a single sort serves both the merge and the row
order within the files.

Streaming micro-batches are too small and too frequent to justify rewriting partitions. They are
appended to a queue instead, which is merged on read and periodically compacted into the partitions.
"""

import hashlib
import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from barmill.functions.dates import utc_timestamp_literal, utc_now
from barmill.operators.merge import latest_per_key
from barmill.operators.shares import repartition_by_size
from barmill.schemas import KEY, SORT_KEY, struct_of
from barmill.storage.dataset import Dataset, Version
from barmill.storage.files import Folder
from barmill.warehouse.months import (
    ROWS_PER_WRITER,
    repartition_for_write,
    in_months,
    month,
    month_of,
)
from barmill.warehouse.specs import DUPLICATE_KEY, Constraint, TableSpec
from barmill.windows import RunWindow

log = logging.getLogger(__name__)

MAX_QUEUED_BATCHES = 16

# Streaming ids allow for this many writer tasks, so a micro-batch keeps its parallelism.
_MAX_BATCH_TASKS = 2**15

_FILE_ORDER = ("month", "ticker", "date")

# Lineage columns stored with each row: its source delivery and the key's delivery count.
LINEAGE = struct_of(
    delivered_at=TimestampNTZType(), delivery_id=LongType(), deliveries=LongType()
)
DELIVERY = ("delivered_at", "delivery_id")


@dataclass(frozen=True)
class LoadResult:
    """The number of keys loaded and, if known, how many of them were inserts."""

    rows: int = 0
    inserted: int | None = 0


@dataclass(frozen=True)
class _TableState:
    """Table version metadata. A month with a size but no folder is read from ``adopted_from``."""

    number: int = 0
    last_id: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    adopted_from: str | None = None
    queue: Sequence[str] = ()
    queued_months: Sequence[str] = ()
    queued_rows: int = 0
    stream_batches: Mapping[str, int] = field(default_factory=dict)

    def months_between(self, start: date | None, end: date | None) -> set[str]:
        """Return non-empty months from the month of ``start`` to that of ``end``, exclusive."""
        start_month = month_of(start or date.min)
        end_month = month_of(end) if end else math.inf
        return {
            m
            for m in {*self.sizes, *self.queued_months}
            if start_month <= int(m) < end_month
        }

    def size_of(self, months: Collection[str]) -> int:
        """Return an upper bound on the row count of ``months``, including all queued versions."""
        queued_count = self.queued_rows if set(months) & set(self.queued_months) else 0
        return queued_count + sum(self.sizes.get(m, 0) for m in months)


class KeyedTable:
    """The table defined by ``spec``, stored at ``root/<layer>/<table>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        rows_per_writer: int = ROWS_PER_WRITER,
    ) -> None:
        self.spec = spec
        self.dataset = Dataset(spark, f"{root}/{spec.layer}/{spec.table}")
        self._schema = StructType([*spec.schema, *LINEAGE])
        self._rows_per_writer = rows_per_writer

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.dataset.exists():
            self._publish(_TableState())

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        state = self._state()
        return not (state.sizes or state.queue)

    def size_between(self, start: date | None = None, end: date | None = None) -> int:
        """Return an upper bound on the row count of ``read_between`` without a Spark job."""
        state = self._state()
        return state.size_of(state.months_between(start, end))

    def adopt(self, path: str) -> None:
        """Initialise an empty table from the Parquet table at ``path``, keeping ids and timestamps.

        The source files are never modified, and are read in place until their month is rewritten.
        Does nothing if the table already has rows.
        """
        state = self._state()
        if not self.is_empty():
            return
        month_stats = (
            self._read_source(path)
            .groupBy(month())
            .agg(count("*"), F.max("id"))
            .collect()
        )
        if not month_stats:
            return
        sizes = {str(m): row_count for m, row_count, _ in sorted(month_stats)}
        last_id = max(max_id for _, _, max_id in month_stats)
        source_path = Folder(self.dataset.spark, path).path
        self._publish(state, last_id=last_id, sizes=sizes, adopted_from=source_path)

    def read(
        self,
        window: RunWindow | None = None,
        tickers: DataFrame | None = None,
        version: int | None = None,
        lineage: bool = False,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table version (the latest by default), optionally filtered by window and tickers.

        Month partitions outside the window are pruned. Pass ``columns`` if only some are needed:
        the queue merge uses whole rows, so a later ``select`` would not prune columns from the scan.
        """
        state = self._state(version)
        months = {*state.sizes, *state.queued_months}
        if window:
            first_month = month_of(window.start)
            last_month = month_of(window.end)
            months = {m for m in months if first_month <= int(m) <= last_month}
        df = self._read_months(state, months, tickers, columns)
        df = df.filter(window.covers()) if window else df
        column_names = columns or self.spec.schema.names
        return df.select(*column_names, *(LINEAGE.names if lineage else ()))

    def read_between(
        self,
        start: date | None,
        end: date | None,
        tickers: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read from the month of ``start`` to that of ``end``, exclusive; None means unbounded."""
        state = self._state()
        df = self._read_months(
            state, state.months_between(start, end), tickers, columns
        )
        return df.select(*(columns or self.spec.schema.names))

    def queued_since(self) -> date | None:
        """Return the first day of the earliest month that has queued rows, if any."""
        months = self._state().queued_months
        return date(*divmod(min(map(int, months)), 100), 1) if months else None

    def fingerprint_before(self, cutoff: date) -> str:
        """Return a hash that changes with every load into a month before that of ``cutoff``."""
        state, end_month = self._state(), month_of(cutoff)
        compacted_months = (m for m in sorted(state.sizes) if int(m) < end_month)
        paths = [state.folders.get(m, state.adopted_from) for m in compacted_months]
        if any(int(m) < end_month for m in state.queued_months):
            paths += state.queue
        return hashlib.sha256(repr(paths).encode()).hexdigest()

    def without_overtaken(
        self, batch_df: DataFrame, window: RunWindow, version: int
    ) -> DataFrame:
        """Drop batch keys in ``window`` that were written with other values after ``version``."""
        if self._state().number == version:
            return batch_df
        join_keys = [*KEY, "deliveries"]
        compare_cols = [*KEY, *self.spec.values]
        current_df, snapshot_df = (
            self.read(window, version=number, lineage=True)
            for number in (None, version)
        )
        changed_df = current_df.dropna(subset="deliveries").join(
            snapshot_df, join_keys, "left_anti"
        )
        conflicts_df = changed_df.select(*compare_cols).subtract(
            self.spec.with_stored_values(batch_df).select(*compare_cols)
        )
        return batch_df.join(conflicts_df, list(KEY), "left_anti")

    def upsert(
        self,
        batch_df: DataFrame | None,
        load_time: datetime | None = None,
        order_by: Sequence[str] = (),
        ignored_constraints: Collection[Constraint] = (),
        preserve_ids: bool = False,
        checked_sizes: Mapping[str, int] | None = None,
    ) -> LoadResult:
        """Insert new keys and overwrite existing ones, including with nulls, in one commit.

        Existing keys keep their id. The audit timestamp is set to ``load_time`` (default: now)
        unless the batch already has that column. Violating a constraint that is not in
        ``ignored_constraints`` raises ``ConstraintError`` and leaves the table unchanged. So does a
        duplicate key, unless ``order_by`` is given to pick the latest row. The batch is read twice,
        to validate and to write, so cache it if it is expensive to compute, and ignore
        ``DUPLICATE_KEY`` if its keys are known to be unique. Set ``preserve_ids`` to use the
        batch's ids when copying rows from another table.

        A caller that has just validated the batch can skip the validation pass by providing
        ``checked_sizes``: row counts for exactly those months that have rows in the batch.
        """
        self.settle()
        state = self._state()
        ignored_constraints = (
            (*ignored_constraints, DUPLICATE_KEY) if order_by else ignored_constraints
        )
        batch_sizes = (
            {}
            if batch_df is None
            else checked_sizes or self._checked_sizes(batch_df, ignored_constraints)
        )
        if not batch_sizes:
            return LoadResult()

        sizes = {
            m: row_count + state.sizes.get(m, 0) for m, row_count in batch_sizes.items()
        }
        observation = Observation()
        incoming_df = self._as_stored(batch_df, load_time, order_by)
        if not preserve_ids:
            incoming_df = incoming_df.withColumn("id", lit(None).cast("long"))
        merged_df = self._merge(state, incoming_df, sizes).observe(
            observation,
            F.max("id").alias("last_id"),
            count_if("_is_new").alias("inserted"),
            count_if("_incoming").alias("keys"),
        )
        folders = self._stage(merged_df, sizes)
        metrics = observation.get

        # Sizes only guide the layout, so an upper bound is enough: cap growth at the total inserts.
        new_sizes = {
            m: state.sizes.get(m, 0) + min(n, metrics["inserted"])
            for m, n in batch_sizes.items()
        }
        self._publish(
            state,
            last_id=max(state.last_id, metrics["last_id"]),
            folders={**state.folders, **folders},
            sizes={**state.sizes, **new_sizes},
        )
        log.info(
            "%s: loaded %d rows, %d new",
            self.spec.name,
            metrics["keys"],
            metrics["inserted"],
        )
        return LoadResult(metrics["keys"], metrics["inserted"])

    def upsert_newer(self, batch_df: DataFrame, stream: str, batch_id: int) -> int:
        """Upsert a micro-batch at a cost proportional to its size, and return its row count.

        A row is replaced only by one with a later ``DELIVERY``, or the same one in a later batch,
        so deliveries may arrive out of order. The batch id is committed with the rows, so replaying
        the last batch is a no-op. Readers merge a ticker's queued rows in one task, so deduplicate
        with ``latest_per_key`` first if the batch may have many rows per key.
        """
        if len(self._state().queue) >= MAX_QUEUED_BATCHES:
            self.settle()
        state = self._state()
        last_batch_id = state.stream_batches.get(stream, -1)
        if batch_id == last_batch_id:
            return 0
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{stream} has lost its progress: batch {last_batch_id} is loaded"
            )

        # Assign every row a new id; the merge keeps the lowest id per key.
        new_id = _generate_surrogate_id(state.last_id, _MAX_BATCH_TASKS)
        with_ids_df = batch_df.coalesce(_MAX_BATCH_TASKS).withColumn("id", new_id)
        violations = self.spec.violations(batch_df)
        observation = Observation()
        observed_df = with_ids_df.observe(
            observation,
            count("*").alias("rows"),
            F.max("id").alias("last_id"),
            concat_ws(" ", collect_set(month())).alias("months"),
            *(
                count_if(is_violated).alias(str(name))
                for name, is_violated in violations.items()
            ),
        )
        folder = self.dataset.stage(
            self._as_stored(observed_df).select(*self._schema.names)
        )
        metrics = observation.get
        if not metrics.get("rows"):
            return 0
        self.spec.refuse({name: metrics[str(name)] for name in violations})
        self._publish(
            state,
            last_id=metrics["last_id"],
            queue=[*state.queue, folder],
            queued_months=sorted({*state.queued_months, *metrics["months"].split()}),
            queued_rows=state.queued_rows + metrics["rows"],
            stream_batches={**state.stream_batches, stream: batch_id},
        )
        log.info("%s: loaded %d rows from %s", self.spec.name, metrics["rows"], stream)
        return metrics["rows"]

    def settle(self, copy_adopted: bool = False) -> None:
        """Compact queued batches into their month partitions to avoid merging on read.

        With ``copy_adopted``, also copy any months still in the external source into the table.
        """
        state = self._state()
        external_months = (
            state.sizes.keys() - state.folders.keys() if copy_adopted else ()
        )
        queued_sizes = self._sizes(state.queue) if state.queue else {}
        sizes = {
            m: state.sizes.get(m, 0) + queued_sizes.get(m, 0)
            for m in sorted({*external_months, *queued_sizes})
        }
        if not sizes:
            return
        repartitioned_df, _ = repartition_for_write(
            self._read_months(state, sizes), sizes, self._rows_per_writer
        )
        folders = {**state.folders, **self._stage(repartitioned_df, sizes)}
        if queued_sizes:
            sizes = self._sizes([folders[m] for m in queued_sizes])
        sizes = {**state.sizes, **sizes}
        self._publish(
            state,
            folders=folders,
            sizes=sizes,
            queue=(),
            queued_months=(),
            queued_rows=0,
        )

    def _state(self, number: int | None = None) -> _TableState:
        version = self.dataset.version(number)
        if not version.number:
            raise FileNotFoundError(
                f"{self.spec.name} has not been created in {self.dataset.path}"
            )
        return _TableState(**version.notes)

    def _publish(self, base_state: _TableState, **changes) -> None:
        state = replace(base_state, number=base_state.number + 1, **changes)
        parts = {**state.folders, **{folder: folder for folder in state.queue}}
        self.dataset.publish(Version(state.number, self._schema, parts, asdict(state)))

    def _read_source(self, path: str) -> DataFrame:
        return self.dataset.spark.read.schema(self._schema).parquet(path)

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        return self.dataset.read_folders(folders, self._schema)

    def _read_settled(self, state: _TableState, months: Collection[str]) -> DataFrame:
        df = self._read_folders(
            [state.folders[m] for m in months if m in state.folders]
        )
        external_months = [
            m for m in months if m in state.sizes and m not in state.folders
        ]
        if not external_months:
            return df
        return df.unionByName(
            self._read_source(state.adopted_from).filter(in_months(external_months))
        )

    def _read_months(
        self,
        state: _TableState,
        months: Collection[str],
        tickers: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        def select_and_filter(rows: DataFrame) -> DataFrame:
            if columns:
                rows = rows.select(
                    *dict.fromkeys(["id", *KEY, *columns, *LINEAGE.names])
                )
            return (
                rows if tickers is None else rows.join(tickers, "ticker", "left_semi")
            )

        queued_months = set(months) & set(state.queued_months)
        compacted_df = select_and_filter(
            self._read_settled(state, set(months) - queued_months)
        )
        if not queued_months:
            return compacted_df
        queued_df = self._read_folders(state.queue).filter(in_months(queued_months))
        versions_df = select_and_filter(
            self._read_settled(state, queued_months).unionByName(queued_df)
        )
        versions_df = repartition_by_size(
            versions_df, state.size_of(queued_months), "ticker"
        )
        aggregates = {"id": F.min("id"), "deliveries": F.sum("deliveries")}
        return compacted_df.unionByName(
            latest_per_key(versions_df, SORT_KEY, [*DELIVERY, "id"], **aggregates)
        )

    def _sizes(self, folders: Collection[str]) -> dict[str, int]:
        month_counts = self._read_folders(folders).groupBy(month()).count().collect()
        return {str(m): row_count for m, row_count in sorted(month_counts)}

    def _checked_sizes(
        self, batch_df: DataFrame, ignored_constraints: Collection[Constraint]
    ) -> dict[str, int]:
        """Validate the batch and return its row count per month, in a single pass."""
        violations = {
            name: count_if(is_violated)
            for name, is_violated in self.spec.violations(batch_df).items()
        }
        if DUPLICATE_KEY not in ignored_constraints:
            violations[DUPLICATE_KEY] = count("*") - count_distinct(struct(*KEY))
        month_stats = (
            batch_df.groupBy(month())
            .agg(count("*"), array(*violations.values()))
            .collect()
        )
        violation_totals = map(sum, zip(*(counts for _, _, counts in month_stats)))
        self.spec.refuse(dict(zip(violations, violation_totals)), ignored_constraints)
        return {str(m): row_count for m, row_count, _ in sorted(month_stats)}

    def _as_stored(
        self,
        batch_df: DataFrame,
        load_time: datetime | None = None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Cast the batch to the table's types, adding the audit timestamp and lineage if absent."""
        defaults = {
            self.spec.stamp: utc_timestamp_literal(load_time or utc_now()),
            **{name: lit(None).cast(LINEAGE[name].dataType) for name in DELIVERY},
            "deliveries": lit(1).cast("long"),
        }
        df = batch_df.withColumns(
            {k: v for k, v in defaults.items() if k not in batch_df.columns}
        )
        if order_by:
            df = latest_per_key(df, SORT_KEY, order_by, deliveries=F.sum("deliveries"))
        return self.spec.with_stored_values(df)

    def _merge(
        self, state: _TableState, incoming_df: DataFrame, sizes: Mapping[str, int]
    ) -> DataFrame:
        """Merge to one row per key, with its id and the ``_incoming`` and ``_is_new`` flags."""
        existing_df = self._read_months(state, sizes).withColumn(
            "_incoming", lit(False)
        )
        combined_df = existing_df.unionByName(
            incoming_df.selectExpr(*self._schema.names, "true AS _incoming")
        )
        repartitioned_df, num_writers = repartition_for_write(
            combined_df, sizes, self._rows_per_writer
        )
        merged_df = latest_per_key(
            repartitioned_df,
            [*_FILE_ORDER, "_writer"],
            ["_incoming"],
            id=coalesce(F.max(when(col("_incoming"), col("id"))), F.max("id")),
            deliveries=F.sum("deliveries"),
            _is_new=bool_and("_incoming"),
        )
        return merged_df.withColumn(
            "id", coalesce("id", _generate_surrogate_id(state.last_id, num_writers))
        )

    def _stage(self, rows: DataFrame, months: Collection[str]) -> dict[str, str]:
        sorted_df = rows.sortWithinPartitions(*_FILE_ORDER)
        folder = self.dataset.stage(
            sorted_df.select(*self._schema.names, "month"), "month"
        )
        return {m: f"{folder}/month={m}" for m in months}


def _generate_surrogate_id(last_id: int, num_tasks: int) -> Column:
    """Generate unique ids above ``last_id``, interleaved across tasks to avoid coordination.

    The expression is only evaluated in the write stage. A retried task therefore replaces all of
    its own rows, and can never duplicate another task's ids.
    """
    row_index = f"monotonically_increasing_id() % {2**33}"
    partition_id = f"if(spark_partition_id() < {num_tasks}, spark_partition_id(), raise_error('extra task'))"
    return expr(f"{last_id}L + 1 + {row_index} * {num_tasks} + {partition_id}")
