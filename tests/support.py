"""Test helpers for reading tables and comparing results."""

import math
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthmark.schema import TABLE_SCHEMAS


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_records(data: DataFrame | pd.DataFrame | Iterable[dict]) -> list[dict]:
    if isinstance(data, DataFrame):
        return data.toArrow().to_pylist()
    return data.to_dict("records") if isinstance(data, pd.DataFrame) else list(data)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            if Path(f"{data_dir}/{table}.parquet").exists():
                conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def read_csv_files(path: Path, sep: str = ";") -> pd.DataFrame:
    """Read a CSV file, or concatenate a directory's CSV files in filename order."""
    files = sorted(path.glob("*.csv")) if path.is_dir() else [path]
    parts = [pd.read_csv(file, sep=sep, float_precision="round_trip") for file in files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def measure_peak_memory_mb[T](func: Callable[[], T]) -> tuple[T, float]:
    """Call `func` and return its result and peak Python and NumPy memory usage in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def assert_same_rows(actual, expected, rel: float = 1e-8, margin: float = 1e-9) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""

    def sort_key(row: dict) -> str:
        return repr(
            [value for value in row.values() if not isinstance(value, float | list)]
        )

    def values_match(a, b) -> bool:
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(map(values_match, a, b))
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=rel, abs_tol=margin)
        return type(a) is type(b) and a == b

    actual, expected = (
        sorted(to_records(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {sort_key(actual_row)[:200]}"
