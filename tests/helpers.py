"""Helpers for building test inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tillsweep.sources.schemas import to_ddl
from tillsweep.sql_checks import render_check_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts (missing keys become null)."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_rows(df, *columns) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-15)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def assert_matches_sql(result, data_dir: Path, query_name: str) -> None:
    """Assert that `result` has the schema and rows of the named SQL query run on `data_dir`."""
    expected = connect_duckdb(data_dir).sql(render_check_sql(query_name))
    types = (_SPARK_TYPES[str(dtype)] for dtype in expected.types)
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())


def read_lines(path) -> list[str]:
    """Read the lines of a text file or a report's part files, splitting only on line feeds."""
    files = sorted(Path(path).glob("*/*.txt")) if Path(path).is_dir() else [Path(path)]
    return b"".join(file.read_bytes() for file in files).decode().split("\n")[:-1]


def list_visible_files(directory) -> list[str]:
    return sorted(path.name for path in Path(directory).glob("[!._]*"))
