"""Helpers for comparing a query's result with the result of its reference SQL definition."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.sources.datasets import SCHEMAS, dataset_path
from wakeline.sql_definitions import load_sql_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(
        result_df.toArrow(), run_sql(load_sql_definition(query_name), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        for row_idx in np.flatnonzero(~_equality_mask(actual[name], expected[name])):
            actual_row, expected_row = (
                table.slice(row_idx, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error does not misalign the compared rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        equal = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-11,
            equal_nan=True,
        )
    else:
        equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return equal & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
