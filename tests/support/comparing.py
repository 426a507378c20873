"""Helpers for comparing Spark results with rows from DuckDB or plain Python."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd

from campaign_engine.sources.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir, sql):
    """Run a SQL statement against a warehouse directory and return the cursor."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def fetch_duckdb_df(data_dir, sql):
    cursor = run_duckdb_query(data_dir, sql)
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def get_current_folder(location):
    latest_version = max(
        marker.name for marker in (Path(location) / "_finished").glob("[0-9]*")
    )
    return Path(location) / latest_version


def read_stored_table(location):
    return pd.read_parquet(get_current_folder(location))


def read_csv_export(location):
    """Parse a CSV export's part files in name order and return (headers, rows)."""
    headers, rows = [], []
    for part_path in sorted(Path(location).glob("current/*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        headers.append(header)
        rows += part_rows
    return headers, rows


def arrow_to_rows(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
