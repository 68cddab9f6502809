"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql).arrow())


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_rows(run_sql(sql, data_dir))


def assert_same_rows(
    result: DataFrame, expected: pa.Table | DataFrame, ordered: bool = False
) -> None:
    """Assert that column names, order, types and rows match. Floats use a relative tolerance of 1e-9."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        mismatch_index = pc.index(
            _values_match(actual_col, expected_col), False
        ).as_py()
        assert (
            mismatch_index < 0
        ), f"{name} differs: {_to_rows(actual.slice(mismatch_index, 1))} != {_to_rows(expected.slice(mismatch_index, 1))}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, or all columns by default, as sorted tuples."""
    return _to_rows(_sort_table((df.select(*columns) if columns else df).toArrow()))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    matches = pc.equal(actual, expected)
    if pa.types.is_floating(actual.type):
        tolerance = pc.max_element_wise(pc.multiply(pc.abs(expected), 1e-9), 1e-12)
        matches = pc.or_(
            matches, pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)
        )
    return pc.coalesce(matches, pc.and_(actual.is_null(), expected.is_null()))
