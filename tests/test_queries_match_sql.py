"""Tests that each query with reference SQL returns the same rows as that SQL in every scenario."""

import importlib
import importlib.util

import pytest

from campaign_engine.queries.catalog import QUERIES
from tests.support.comparing import arrow_to_rows, assert_same_rows, run_duckdb_query


def collect_reference_sql():
    for name, query in QUERIES.items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if statement := getattr(
                importlib.import_module(module_name), name.upper(), None
            ):
                yield pytest.param(statement, id=name, marks=pytest.mark.query(name))


@pytest.mark.parametrize(
    "scenario", ["sample", "awkward", "strained", "no_buyers", "empty"]
)
@pytest.mark.parametrize("statement", list(collect_reference_sql()))
def test_query_matches_reference_sql(statement, scenario, data_dir, result):
    expected = run_duckdb_query(data_dir, statement)
    assert result.column_names == [column[0] for column in expected.description]
    assert result.num_rows or scenario in ("no_buyers", "empty")
    assert_same_rows(arrow_to_rows(result), expected.fetchall())
