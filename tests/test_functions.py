"""Tests for column expressions, checked against Python's decimal, csv and datetime modules."""

import csv
import io
import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.functions import dates, numbers, text
from barmill.schemas import STORED_PRICE
from tests.helpers import collect_column, make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
near_rounding_ties = st.builds(
    lambda units, offset: (units + 0.5) / 10_000 + offset,
    st.integers(-(10**12), 10**12),
    st.sampled_from([0, 1e-14, -1e-14, -4e-11, -6e-11, 1e-7, -1e-7]),
)


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    return collect_column(df.select("n", expression.alias("result")), "result", ["n"])


def quantise(value, decimals):
    return Decimal(str(value)).quantize(
        Decimal(10) ** -decimals, ROUND_HALF_UP, Context(prec=400)
    )


@few_examples
@given(st.lists(near_rounding_ties | st.floats(), min_size=100, max_size=100))
@example(
    [
        1.00005,
        -1.00005,
        1.00004999999999,
        99999999.99994,
        99999999.99995,
        -0.0,
        math.nan,
    ]
)
def test_decimal_cast_rounds_to_ten_places_first_and_detects_overflow(spark, values):
    rounded = [
        quantise(quantise(v, 10), 4) if math.isfinite(v) else None for v in values
    ]
    overflow_flags = [value is not None and abs(value) >= 10**8 for value in rounded]
    actual = evaluate(
        spark, "double", values, numbers.to_decimal("value", STORED_PRICE)
    )
    assert actual == [
        None if overflows else value
        for value, overflows in zip(rounded, overflow_flags)
    ]
    assert (
        evaluate(spark, "double", values, numbers.overflows("value", STORED_PRICE))
        == overflow_flags
    )


@few_examples
@given(
    st.lists(
        near_rounding_ties | st.floats(allow_nan=False), min_size=100, max_size=100
    )
)
@pytest.mark.parametrize("decimals", [4, 10])
def test_round_half_up_matches_spark_round(spark, decimals, values):
    actual = evaluate(spark, "double", values, numbers.round_half_up("value", decimals))
    assert actual == evaluate(spark, "double", values, F.round("value", decimals))


def test_parse_long_preserves_64_bit_precision(spark):
    cases = {
        "12.0": 12,
        "2.5": 3,
        "-2.5": -3,
        " 1.2e3 ": 1200,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "1e-999999999": 0,
        "1e999999999": None,
        "many": None,
    }
    assert evaluate(spark, "string", cases, numbers.parse_long("value")) == list(
        cases.values()
    )


def test_parse_local_date_ignores_timezone_offset(spark):
    valid = ["2026-06-01", " 2026-06-01 00:00:00+07:00", "2026-06-01T23:59:59-11:00"]
    invalid = ["2026-6-1", "2026-02-30", "06/01/2026", "2026-06", "0000-01-01", "junk"]
    parsed = evaluate(
        spark, "string", valid + invalid, dates.parse_local_date(col("value"))
    )
    assert parsed == [date(2026, 6, 1)] * 3 + [None] * 6


def test_epoch_millis_convert_to_utc_date(spark):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        253402300799999: date.max,
        2**62: None,
    }
    actual = evaluate(spark, "long", cases, dates.epoch_millis_to_date(col("value")))
    assert actual == list(cases.values())


def test_timestamp_literal_is_converted_to_utc(spark):
    local_time = datetime(2026, 3, 8, 9, 30, tzinfo=timezone(timedelta(hours=7)))
    assert evaluate(spark, "int", [0], dates.utc_timestamp_literal(local_time)) == [
        datetime(2026, 3, 8, 2, 30)
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a1 ,"é\\', max_size=5), min_size=1, max_size=5), min_size=50
    )
)
def test_split_cells_round_trips_quoted_csv(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, "string", lines, text.split_cells(col("value"))) == rows


def test_split_cells_matches_csv_module_on_malformed_quoting(spark):
    # Synthetic malformed lines.
    lines = ['a,"b,c', 'a"b,c"', '"a"b,c', ',"",', '"', f'"{"x," * 20_000}",1']
    cells = evaluate(spark, "string", lines, text.split_cells(col("value")))
    assert cells == [next(csv.reader([line])) for line in lines]
