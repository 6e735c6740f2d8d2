"""Tests for run windows, vendor file layouts, downloads and JSON exports."""

import json
import math
import os
from datetime import date
from itertools import chain

import pandas as pd
import pytest
from barmill.schemas import BAR_COLUMNS, BARS
from barmill.sources import json_records, queries
from barmill.sources.json_records import JsonLinesExport
from barmill.storage.dataset import Dataset
from barmill.windows import RunWindow
from tests.helpers import (
    make_bar,
    bars,
    collect_column,
    day,
    read_json_lines,
    make_price_rows,
    setting,
    write_tables,
)


def test_daily_window_is_61_days():
    window = RunWindow.daily("2026-06-29")
    assert (window.start, window.end) == (date(2026, 4, 30), date(2026, 6, 30))


@pytest.mark.parametrize("bounds", [("", ""), ("2026-01-01", ""), (None, "2026-01-01")])
def test_missing_bound_falls_back_to_daily_window(bounds):
    assert RunWindow.resolve("2026-06-29", *bounds) == RunWindow.daily("2026-06-29")


def test_backfill_window_has_no_warm_up_period():
    window = RunWindow.resolve("2026-06-29", "2026-01-01", day(9))
    assert window == RunWindow("backfill", day(0), day(9))


@pytest.mark.parametrize("text", [" ", "20260101", "2026-1-1", "2026-02-30"])
def test_malformed_bound_is_rejected(text):
    with pytest.raises(ValueError):
        RunWindow.resolve("2026-06-29", text, "2026-03-01")


def test_export_writes_explicit_nulls_and_overwrites_previous_export(spark, tmp_path):
    export = JsonLinesExport(spark, str(tmp_path))
    export.write(bars(spark, make_bar(0), make_bar(1)))
    export.write(
        bars(
            spark, make_bar(0, ' é"', 1 / 3, open=math.nan, high=math.inf, volume=None)
        )
    )
    (line,) = chain(*read_json_lines(export.current))
    values = ["2026-01-01", ' é"', None, None, *[0.3333333333] * 3, None]
    assert list(json.loads(line).items()) == list(zip(BAR_COLUMNS, values))
    assert export.read(BARS).count() == 1


def test_sorted_export_row_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path
):
    closes = {f"T{i}": range(1, 40) for i in range(30)}
    input_dir = write_tables(tmp_path, stock_prices=make_price_rows(**closes))
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "7000"),
    ):
        numbered = queries.export_sorted_metrics(
            spark, input_dir, str(tmp_path / "out")
        )
        assert collect_column(numbered, "row_no") == list(range(1, 30 * 39 + 1))
    files = read_json_lines(JsonLinesExport(spark, str(tmp_path / "out")).current)
    exported = [json.loads(line) for line in chain(*files)]
    assert len(files) > 1
    assert exported == sorted(
        exported, key=lambda record: (record["ticker"], record["date"])
    )


def test_json_arrays_are_read_from_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[\n{"date": 0, "close": 1},\n{"date": "2026-01-01"}\n]\n'
    )
    parsed = json_records.parse_payloads(json_records.read_folder(spark, str(tmp_path)))
    assert collect_column(json_records.extract_bars(parsed), "date") == [
        date(1970, 1, 1),
        day(0),
    ]


def test_unreadable_payloads_are_reported(spark, tmp_path):
    # The truncated payload is synthetic.
    batches = [
        (1, None, '[{"close": 1}]'),
        (2, None, '[{"clo'),
        (3, None, None),
        (4, None, "[]"),
    ]
    input_dir = write_tables(tmp_path, record_batches=batches)
    assert queries.import_json_records(spark, input_dir, input_dir).count() == 1
    reported = Dataset(spark, tmp_path / "unreadable").read()
    assert sorted(reported.collect()) == [(2, "unreadable"), (3, "no_payload")]
