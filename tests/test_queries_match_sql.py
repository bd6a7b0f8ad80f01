"""Tests that every query with a DuckDB reference SQL statement returns the same result as that statement."""

import importlib
import pkgutil

import pytest

from funnelcast import queries
from tests.support import assert_matches_sql, get_data_dir, settings


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))


def test_matches_sql_on_sample_tables(spark, query, sql):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_matches_sql_on_edge_cases_with_skewed_keys_in_non_utc_time_zone(
    spark, odd_folder, heavy_routes, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        assert_matches_sql(query(spark, odd_folder), sql, odd_folder)


def test_matches_sql_on_empty_tables(spark, empty_folder, query, sql):
    assert_matches_sql(query(spark, empty_folder), sql, empty_folder)
