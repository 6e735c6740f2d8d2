"""Compare each query that has reference SQL with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pytest

import barmill
from barmill.jobs import discover_queries
from barmill.sql import duckdb_sql
from tests.helpers import assert_same_rows

# Surrogate keys must be unique and stable, but their exact values are unspecified.
ID_COLUMNS = ("id", "first_id", "id_at_stop")


def get_queries_with_sql():
    sql_names = {
        path.stem for path in Path(barmill.__file__).parent.glob("*/sql/*.sql")
    }
    return [query for name, query in discover_queries().items() if name in sql_names]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently as one small query leaves most cores idle."""
    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected)
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", get_queries_with_sql())
def test_query_matches_reference_sql(results, duck, query):
    actual = results[query].result()
    id_columns = [name for name in ID_COLUMNS if name in actual.column_names]
    if id_columns:
        assert pc.count_distinct(actual["id"]).as_py() == actual.num_rows
    for name in id_columns:
        assert not pc.any(pc.not_equal(actual[name], actual["id"])).as_py()
    expected = duck.sql(duckdb_sql(query.__name__)).to_arrow_table()
    assert_same_rows(actual.drop_columns(id_columns), expected)
