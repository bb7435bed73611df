"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridmetrics.sources.tables import TABLE_SCHEMAS


def run_sql(query: str, data_dir: Path | str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would let NaN pass range filters.
            connection.sql(
                f"FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with naive UTC timestamps, matching DuckDB."""
    table = df.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Null and NaN are distinct. Floating-point values may differ by ``tolerance``.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            actual_values, expected_values = (
                t[name].fill_null(-math.pi * 1e300).to_numpy()
                for t in (actual, expected)
            )
            matches = np.isclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = np.array(actual[name].to_pylist(), object) == np.array(
                expected[name].to_pylist(), object
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()} instead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(to_arrow(actual), to_arrow(expected))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples in ascending order, with naive UTC timestamps."""
    selected_df = df.select(*(columns or df.columns))
    table = to_arrow(selected_df).sort_by(
        [(name, "ascending") for name in selected_df.columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
