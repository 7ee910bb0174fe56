"""Compare query results with DuckDB reference results computed from the same tables."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from formbook.plans.catalog import get_queries_by_name
from formbook.sources.schemas import TABLE_SCHEMAS


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    module_name = f"{get_queries_by_name()[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL against the input tables present in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        is_equal = _compare_values(actual[field.name], expected[field.name])
        if not is_equal.all():
            mismatch_index = int(np.argmin(is_equal))
            raise AssertionError(
                f"{field.name} differs in {(~is_equal).sum()} rows, first in\n"
                f"  actual   {actual.slice(mismatch_index, 1).to_pylist()}\n"
                f"  expected {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-10, atol=1e-9, equal_nan=True
    )
    return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
