"""Helpers for comparing Spark results with DuckDB reference results."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from closebook.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query_fn: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    sql_module = f"{inspect.getmodule(query_fn).__name__}_sql"
    return (
        getattr(import_module(sql_module), query_fn.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by symbol and date."""
    return (
        _to_arrow(data).to_pandas().sort_values(["symbol", "date"], ignore_index=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            idx = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(idx, 1).to_pylist()} is not {expected.slice(idx, 1).to_pylist()}"
            )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()
