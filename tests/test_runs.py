"""End-to-end tests for pipeline runs: outcomes, retries and both kinds of history."""

import json

import pytest
from barmill.cli import main
from barmill.plans.backfills import load_valid_tickers, ticker_summary
from barmill.schemas import VENDOR_FILES
from barmill.sources.json_records import JsonLinesExport
from tests.helpers import day, make_df, read_json_lines

CLOSES = [100 + i % 7 + i / 10 for i in range(100)]


def csv_text(closes):
    return "Date,Close\n" + "".join(
        f"{day(n)},{close}\n" for n, close in enumerate(closes)
    )


def test_quarantine_backfill_is_idempotent(spark, warehouse):
    rows = [
        (1, "AAA", None, None, csv_text([1, 3])),
        (2, "BAD", None, None, csv_text([1, -1, 1])),
    ]
    files = make_df(spark, VENDOR_FILES, rows)
    for _ in range(2):
        load_valid_tickers(warehouse, files, files)
    assert sorted(ticker_summary(warehouse).collect()) == [
        ("AAA", "loaded", 0, 2, 2, 2),
        ("BAD", "negative_close", 3, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "command", ["export", "deliver", "rebuild", "resume", "superseded"]
)
def test_nonexistent_warehouse_path_fails_without_side_effects(
    spark, tmp_path, command
):
    export = JsonLinesExport(spark, tmp_path / "export")
    export.write(spark.range(3))
    options = {
        "export": ["--table", "mart", "--output", str(tmp_path / "export")],
        "deliver": ["--url", "jdbc:derby:memory:absent"],
    }
    assert main([command, str(tmp_path / "warehuose"), *options.get(command, [])]) == 2
    assert not (tmp_path / "warehuose").exists()
    assert sum(map(len, read_json_lines(export.current))) == 3


def stub_vendor(ticker, start, end):
    if ticker == "DOWN":
        raise TimeoutError("too slow")
    return csv_text(CLOSES if ticker == "AAA" else [])


def test_cli_rejects_malformed_date(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["resume", str(tmp_path), "--run-date", "2026-6-29"])
    assert "YYYY-MM-DD" in capsys.readouterr().err and not any(tmp_path.iterdir())
