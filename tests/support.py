"""Helpers for building test inputs and comparing results."""

import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastekin.jobs import JOBS
from tastekin.sources.published import PublishedTable
from tastekin.sources.readers import detect_format
from tastekin.sources.schemas import SCHEMAS
from tastekin.sources.store import StoredTable, is_stored_table

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_inputs(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_input(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_published(output_dir, name):
    """Read a published table's rows directly with PyArrow, as an external consumer would."""
    return pq.read_table(f"{output_dir}/{name}").to_pylist()


def stored(spark, output_dir, name):
    """Return the named StoredTable or PublishedTable in `output_dir`."""
    if is_stored_table(spark, path := f"{output_dir}/{name}"):
        return StoredTable(spark, path)
    return PublishedTable(spark, output_dir, name, detect_format(spark, path))


def get_job_sql(job_name):
    """Return the job's DuckDB reference query, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), job_name.upper(), None)
    return None


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting rows read, including rereads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(_normalize_value(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, DataFrame):
        value = value.toArrow().to_pylist()
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple, set))
        else value
    )


def _sort_key(row):
    non_floats = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _close(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
