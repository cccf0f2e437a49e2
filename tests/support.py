"""Test helpers for running SQL in DuckDB and comparing tables."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TABLES = ("traffic_events", "traffic_graph_events", "flow_responses", "feature_history")


def for_query(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test to check the `result` of each named query."""
    return pytest.mark.parametrize("query", names)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [repr(round(value, 7) + 0.0) for value in row if isinstance(value, float)],
    ]


def sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_one_row_per_key(
    actual: pa.Table, allowed: pa.Table, key_columns: Sequence[str]
) -> None:
    """Assert that `actual` contains exactly one of the `allowed` rows for each key in `allowed`."""
    assert _get_column_types(actual) == _get_column_types(allowed)
    assert set(sorted_rows(actual)) <= set(sorted_rows(allowed))
    assert_same_table(
        actual.select(list(key_columns)),
        allowed.group_by(list(key_columns)).aggregate([]),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns or table.column_names)
    rows = zip(*(column.to_pylist() for column in selected.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that `actual` contains exactly the expected rows, ignoring row order."""
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_table(actual, pa.Table.from_pylist(rows, actual.schema))
