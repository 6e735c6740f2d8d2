"""Helpers for building small test tables and comparing results."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.schemas import BARS, INPUT_TABLES, PRICES, STOCK_PRICES
from barmill.sources.tables import table_path
from barmill.sql import duckdb_sql

START = date(2026, 1, 1)


def day(offset):
    return START + timedelta(days=offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples; missing keys are null, decimals accept floats."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = {}
    for field in to_arrow_schema(schema):
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type):
            decimal_strings = [
                None if value is None else f"{value:.{field.type.scale}f}"
                for value in values
            ]
            columns[field.name] = pa.array(decimal_strings, pa.string()).cast(
                field.type
            )
        else:
            columns[field.name] = pa.array(values, field.type)
    return pa.table(columns)


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, **rows):
    """Write all input tables under ``folder``; tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def connect_duckdb(folder):
    """Open a DuckDB connection with the input tables under ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
    return connection


def returns_by_ticker(connection, limit=0.25):
    """Pivot daily returns within +/- ``limit`` into a date-by-ticker pandas DataFrame."""
    returns_pdf = (
        connection.sql(duckdb_sql("daily_returns")).to_arrow_table().to_pandas()
    )
    filtered_pdf = returns_pdf[returns_pdf["daily_return"].abs() <= limit]
    return filtered_pdf.pivot(index="date", columns="ticker", values="daily_return")


def make_bar(bar_date=0, ticker="AAA", close=10.0, **overrides):
    """Build a bar with all prices set to ``close``, then apply ``overrides``."""
    bar_date = day(bar_date) if isinstance(bar_date, int) else bar_date
    return {
        "date": bar_date,
        "ticker": ticker,
        **dict.fromkeys(PRICES, close),
        "volume": 100,
        **overrides,
    }


def bars(spark, *rows):
    return make_df(spark, BARS, rows)


def make_price_rows(**closes):
    """Build stock price rows on consecutive days from ``ticker=[closes]`` arguments."""
    rows = (
        make_bar(n, ticker, close)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    )
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_prices_df(spark, **closes):
    return make_df(spark, STOCK_PRICES, make_price_rows(**closes))


def closes_from_returns(returns, start=1000.0):
    return (start * np.cumprod(np.concatenate([[1], 1 + np.asarray(returns)]))).tolist()


def records(rows, *order_by):
    return (rows.orderBy(*order_by) if order_by else rows).toArrow().to_pylist()


def collect_column(rows, name, order_by=("ticker", "date")):
    return rows.orderBy(*order_by).toArrow()[name].to_pylist()


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        is_match = pc.equal(actual_col, expected_col)
        if pa.types.is_floating(field.type):
            tolerance = pc.multiply(
                pc.max_element_wise(pc.abs(expected_col), 1.0), 1e-9
            )
            is_match = pc.or_(
                is_match,
                pc.less_equal(pc.abs(pc.subtract(actual_col, expected_col)), tolerance),
            )
        is_mismatch = pc.invert(
            pc.coalesce(is_match, pc.and_(actual_col.is_null(), expected_col.is_null()))
        )
        mismatch_samples = (
            table.filter(is_mismatch).slice(0, 3).to_pylist()
            for table in (actual, expected)
        )
        assert not pc.any(is_mismatch).as_py(), (field.name, *mismatch_samples)


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def read_json_lines(folder):
    """Return the lines of each JSON file in a local folder, ordered by file name."""
    paths = sorted(Path(folder.removeprefix("file:")).glob("*.json"))
    return [path.read_text().splitlines() for path in paths]


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
