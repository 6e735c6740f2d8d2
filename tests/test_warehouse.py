"""Tests for versioned datasets and keyed tables: atomic commits, IDs, timestamps and constraints."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, lit

from barmill.sources.tables import table_path
from barmill.storage.dataset import Dataset, Version
from barmill.warehouse import tables
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.specs import RAW, DUPLICATE_KEY, ConstraintError
from barmill.warehouse.tables import KeyedTable, LoadResult
from barmill.windows import RunWindow
from tests.helpers import (
    make_bar,
    bars,
    collect_column,
    day,
    make_price_rows,
    records,
    write_tables,
)

MONDAY = datetime(2026, 6, 1)
TUESDAY = datetime(2026, 6, 2)


def test_append_overwrites_same_named_part_with_snapshot_isolation(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    dataset.append(spark.range(2), "monday")
    snapshot_df = dataset.read()
    dataset.append(spark.range(3), "monday")
    dataset.append(spark.range(4), "tuesday")
    assert (snapshot_df.count(), dataset.read().count()) == (2, 7)
    assert dataset.superseded(keep_versions=1) == dataset.folders(dataset.version(1))
    assert dataset.superseded(keep_versions=3) == []
    dataset.clear()
    assert dataset.read().isEmpty()
    assert dataset.read(dataset.version(2)).count() == 3


def test_micro_batches_are_compacted_and_replay_is_idempotent(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        dataset.append_batch(spark.range(batch_id, batch_id + 1), batch_id, merge_at=2)
    assert collect_column(dataset.read(), "id", ["id"]) == [0, 1, 2, 3, 4]
    assert len(dataset.folders()) == 3


def test_failed_write_is_not_published(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    dataset.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        dataset.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert dataset.read().count() == 2


def test_second_writer_fails_on_version_conflict(spark, tmp_path):
    Dataset(spark, tmp_path).publish(Version(1))
    with pytest.raises(FileExistsError):
        Dataset(spark, tmp_path).publish(Version(1))


def test_upsert_fails_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw.stock_prices"):
        Warehouse(spark, tmp_path).raw.upsert(bars(spark, make_bar()))


def test_upsert_updates_values_and_timestamps_and_preserves_ids(spark, warehouse):
    warehouse.raw.upsert(bars(spark, make_bar(0), make_bar(1), make_bar(2)), MONDAY)
    original_ids = collect_column(warehouse.raw.read(), "id")
    warehouse.initialise()
    batch_df = bars(
        spark,
        make_bar(1),
        make_bar(2, close=1.00005, open=None, high=math.nan),
        make_bar(3),
    )
    assert warehouse.raw.upsert(batch_df, TUESDAY) == LoadResult(rows=3, inserted=1)

    rows = records(warehouse.raw.read(), "date")
    assert [row["id"] for row in rows[:3]] == original_ids and rows[3]["id"] > max(
        original_ids
    )
    assert [row["ingested_at"] for row in rows] == [MONDAY, TUESDAY, TUESDAY, TUESDAY]
    assert (rows[2]["open"], rows[2]["high"], rows[2]["close"]) == (
        None,
        None,
        Decimal("1.0001"),
    )


def test_upsert_resolves_columns_by_name(spark, warehouse):
    batch_df = bars(spark, make_bar(open=1.0, close=2.0))
    warehouse.raw.upsert(batch_df.select(*batch_df.columns[::-1]))
    assert warehouse.raw.read().select("open", "close", "volume").first() == (1, 2, 100)


@pytest.mark.parametrize(
    ("row", "constraint"),
    [
        (make_bar(None), ("date", "null")),
        (make_bar(1, None), ("ticker", "null")),
        (make_bar(1, "X" * 21), ("ticker", "too_long")),
        (make_bar(1, low=-99999999.99996), ("low", "overflow")),
        (make_bar(0), DUPLICATE_KEY),
    ],
)
def test_single_constraint_violation_rejects_entire_load(
    spark, warehouse, row, constraint
):
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.raw.upsert(bars(spark, make_bar(0), make_bar(40), row))
    assert exc_info.value.counts == {constraint: 1}
    assert warehouse.raw.is_empty() and warehouse.raw.read().isEmpty()


def test_upsert_with_order_by_deduplicates_keys(spark, warehouse):
    batch_df = bars(
        spark,
        make_bar(close=1, volume=2),
        make_bar(close=2, volume=3),
        make_bar(close=3, volume=1),
    )
    warehouse.raw.upsert(batch_df, order_by=["volume"])
    assert collect_column(warehouse.raw.read(), "close") == [2]


def test_empty_upsert_is_noop(spark, warehouse):
    original_version = warehouse.raw.dataset.version()
    assert (
        warehouse.raw.upsert(None) == warehouse.raw.upsert(bars(spark)) == LoadResult()
    )
    assert warehouse.raw.dataset.version() == original_version


def test_upsert_rewrites_only_affected_months_and_read_prunes_partitions(
    spark, warehouse
):
    warehouse.raw.upsert(
        bars(spark, make_bar(0), make_bar(40), make_bar(date(999, 1, 1)))
    )
    original_files = set(warehouse.raw.read().inputFiles())
    warehouse.raw.upsert(bars(spark, make_bar(41)))
    (replaced_file,) = original_files - set(warehouse.raw.read().inputFiles())
    assert "month=202602" in replaced_file
    february_df = warehouse.raw.read(RunWindow("backfill", day(41), day(50)))
    assert (len(february_df.inputFiles()), february_df.count()) == (1, 1)


def test_large_month_partition_is_split_across_files_with_unique_ids(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, RAW, rows_per_writer=200)
    table.create()
    for ticker_ids in (range(0, 60), range(40, 100)):
        table.upsert(
            bars(
                spark,
                *(
                    make_bar(n, f"T{ticker_id}")
                    for ticker_id in ticker_ids
                    for n in range(20, 35)
                ),
            )
        )
    assert table.read().agg(count("*"), count_distinct("id")).first() == (1500, 1500)
    assert sum("month=202601" in path for path in table.read().inputFiles()) > 4


@pytest.mark.parametrize("copy", [False, True])
def test_importing_external_table_preserves_ids_and_source_file(
    spark, warehouse, tmp_path, copy
):
    write_tables(tmp_path, stock_prices=make_price_rows(AAA=range(70)))
    source_path = table_path(tmp_path, "stock_prices")
    original_bytes = Path(source_path).read_bytes()
    warehouse.raw.adopt(source_path)
    warehouse.raw.settle(copy_adopted=copy)
    warehouse.raw.upsert(bars(spark, make_bar(40, close=0.5), make_bar(200)))
    warehouse.raw.adopt(source_path)

    *stored_ids, new_id = collect_column(warehouse.raw.read(), "id")
    assert stored_ids == list(range(1, 71)) and new_id > 70
    assert collect_column(warehouse.raw.read(), "close")[39:42] == [39, 0.5, 41]
    assert Path(source_path).read_bytes() == original_bytes
    assert (
        any(source_path in path for path in warehouse.raw.read().inputFiles())
        is not copy
    )


def deliver(table, batch_id, delivery_id, *dates):
    batch_df = bars(
        table.dataset.spark,
        *(make_bar(bar_date, close=delivery_id) for bar_date in dates),
    )
    return table.upsert_newer(
        batch_df.selectExpr("*", f"{delivery_id}L delivery_id"), "s", batch_id
    )


def test_late_delivery_and_replayed_batch_do_not_overwrite_values(warehouse):
    assert (
        deliver(warehouse.raw, 0, 7, day(0))
        == deliver(warehouse.raw, 1, 3, day(0))
        == 1
    )
    assert deliver(warehouse.raw, 1, 9, day(0)) == deliver(warehouse.raw, 2, 9) == 0
    assert warehouse.raw.read(lineage=True).select("close", "deliveries").collect() == [
        (7, 2)
    ]
    with pytest.raises(RuntimeError, match="lost its progress"):
        deliver(warehouse.raw, 0, 9, day(0))


def test_stream_defers_compaction_until_queue_is_full(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_QUEUED_BATCHES", 2)
    warehouse.raw.upsert(bars(spark, make_bar(0), make_bar(1)))
    base_dirs = set(warehouse.raw.dataset.folders())
    deliver(warehouse.raw, 0, 5, day(1), day(40))
    original_ids = collect_column(warehouse.raw.read(), "id")
    deliver(warehouse.raw, 1, 6, day(40))
    assert base_dirs < set(warehouse.raw.dataset.folders())

    deliver(warehouse.raw, 2, 4, day(0), day(40))
    assert not base_dirs & set(warehouse.raw.dataset.folders())
    assert collect_column(warehouse.raw.read(), "close") == [4, 5, 6]
    warehouse.raw.upsert(bars(spark, make_bar(40, close=1.0)))
    assert collect_column(warehouse.raw.read(), "close") == [4, 5, 1]
    assert (
        collect_column(warehouse.raw.read(), "id") == original_ids
        and len(set(original_ids)) == 3
    )


def test_mixed_batch_and_streaming_upserts_match_reference_model(spark, tmp_path):
    rng = random.Random(0)
    initial_rows = make_price_rows(AAA=[0] * 100)
    table = KeyedTable(spark, tmp_path, RAW, rows_per_writer=25)
    table.create()
    table.adopt(
        table_path(write_tables(tmp_path, stock_prices=initial_rows), "stock_prices")
    )
    expected_closes = {(row["date"], row["ticker"]): 0 for row in initial_rows}
    ids_by_key = {(row["date"], row["ticker"]): row["id"] for row in initial_rows}

    for batch_id, operation in enumerate(
        ["stream", "stream", "load", "stream", "settle", "load"] * 2
    ):
        delivery_id, start_day = rng.randrange(1, 9), rng.randrange(120)
        keys = {
            (day(start_day + rng.randrange(40)), rng.choice(["AAA", "B"]))
            for _ in range(30)
        }
        batch_df = bars(spark, *(make_bar(*key, delivery_id) for key in keys))
        batch_df = batch_df.withColumn("delivery_id", lit(delivery_id).cast("long"))
        if operation == "settle":
            table.settle()
        elif operation == "load":
            table.upsert(batch_df)
            expected_closes |= dict.fromkeys(keys, delivery_id)
        else:
            table.upsert_newer(batch_df, "s", batch_id)
            expected_closes |= {
                key: max(delivery_id, expected_closes.get(key, 0)) for key in keys
            }

        rows = table.read().collect()
        assert {(row.date, row.ticker): row.close for row in rows} == expected_closes
        assert all(
            ids_by_key.setdefault((row.date, row.ticker), row.id) == row.id
            for row in rows
        )
        assert len(set(ids_by_key.values())) == len(rows)


def test_streaming_upsert_enforces_constraints(warehouse):
    with pytest.raises(ConstraintError, match="date: 1 null"):
        deliver(warehouse.raw, 0, 1, day(0), None)
    assert warehouse.raw.is_empty()


def test_tables_can_be_queried_through_sql_views(spark, warehouse):
    warehouse.raw.upsert(bars(spark, make_bar()))
    warehouse.create_views()
    deliver(warehouse.raw, 0, 1, day(40))
    warehouse.create_views()
    joined_df = spark.sql(
        "FROM raw.stock_prices LEFT JOIN mart.stock_metrics USING (date, ticker)"
    )
    assert collect_column(joined_df, "date") == [day(0), day(40)] and collect_column(
        joined_df, "ma7"
    ) == [None, None]
