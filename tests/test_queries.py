"""Check that every query returns its expected schema and matches its reference SQL, if it has any."""

import tomllib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spendstar.queries.catalog import QUERIES
from spendstar.schema import WAREHOUSE_SCHEMAS
from spendstar.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    LARGE_TABLE_CONF,
    to_comparable_tuples,
    run_sql,
    get_reference_sql,
    write_tables,
)

REFERENCE_SQL = {name: sql for name in QUERIES if (sql := get_reference_sql(name))}
EXPECTED_SCHEMAS = tomllib.loads(Path(__file__).with_name("schemas.toml").read_text())


def run_query(spark, data_dir, name, settings):
    """Run a query in an isolated session, check its schema, and return the result as an Arrow table."""
    session = spark.newSession()
    with temporary_settings(session, settings):
        result_df = QUERIES[name](session, data_dir)
        actual_schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in result_df.dtypes
            if not column[0].isdigit()
        )
        assert actual_schema == " ".join(EXPECTED_SCHEMAS[name].split())
        return result_df.toArrow()


@pytest.fixture(scope="module")
def running(request, spark, data_root, awkward_dir, empty_dir):
    """Run the queries for all selected tests concurrently, since a single small query leaves most cores idle."""
    inputs_by_test = {
        test_on_sample_data: (str(data_root / "sf0.001"), {}),
        test_on_awkward_data_without_broadcasts: (awkward_dir, LARGE_TABLE_CONF),
        test_on_empty_tables: (empty_dir, {}),
    }
    # Run streaming queries serially: the first one initializes JVM callbacks, which is not thread-safe.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for test in request.session.items:
        if test.function in inputs_by_test:
            name, (data_dir, settings) = (
                test.callspec.params["name"],
                inputs_by_test[test.function],
            )
            pool = stream_pool if name.startswith("stream_") else batch_pool
            futures[test] = pool.submit(run_query, spark, data_dir, name, settings)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, running):
    """Return a callable that waits for the current test's query and returns its result or raises its exception."""
    return running[request.node].result


def _has_final_order_by(sql):
    order_by_parts = sql.rpartition("ORDER BY")
    return bool(order_by_parts[1]) and ")" not in order_by_parts[2]


def assert_matches_reference_sql(result, data_dir, name):
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    actual_rows = to_comparable_tuples(result.select(expected.column_names))
    assert Counter(actual_rows) == Counter(to_comparable_tuples(expected))
    if _has_final_order_by(REFERENCE_SQL[name]):
        assert actual_rows == to_comparable_tuples(expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_sample_data(outcome, data_root, name):
    assert_matches_reference_sql(outcome(), str(data_root / "sf0.001"), name)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_awkward_data_without_broadcasts(outcome, awkward_dir, name):
    assert outcome().num_rows > 0
    assert_matches_reference_sql(outcome(), awkward_dir, name)


def test_constraint_audit_on_duplicate_and_null_keys(spark, tmp_path):
    tables = generate_edge_case_tables()
    invalid_tables = {
        name: [*tables[name], *tables[name][:3], tables[name][-1], {}, {}]
        for name in WAREHOUSE_SCHEMAS
    }
    invalid_tables["dim_date"].append({"date_id": 77, "weekday_no": 0})
    data_dir = write_tables(tmp_path, **invalid_tables)
    name = "warehouse_constraint_audit"
    assert_matches_reference_sql(run_query(spark, data_dir, name, {}), data_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(outcome, empty_dir, name):
    if name in (
        "read_statements",
        "bind_columns",
        "file_lineage",
        "load_statement_folder",
    ):
        with pytest.raises(FileNotFoundError):
            outcome()
    elif name in REFERENCE_SQL:
        assert_matches_reference_sql(outcome(), empty_dir, name)
    elif name in ("merchant_category_accuracy", "forecast_errors"):
        assert to_comparable_tuples(outcome()) == [(0, None, None)]
    else:
        assert outcome().num_rows == 0
