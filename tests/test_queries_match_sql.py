"""Tests comparing every query that has an exact result with its reference SQL, run in DuckDB."""

import pytest

from postlake.catalog import QUERIES
from postlake.crosscheck import load_expected_sql
from tests.support import CollectedResult, assert_matches_sql, run_cases_concurrently

EXPECTED_SQL = {
    **load_expected_sql("postlake.plans"),
    **load_expected_sql("postlake.jobs"),
    **load_expected_sql("postlake.streaming"),
}
SORT_COLUMNS = {
    "top_category_by_country": ["country"],
    "category_max_pair_by_country": ["country"],
    "category_counts_by_year": ["category"],
    "follower_max_by_country_poster": ["country"],
    "category_counts_by_age": ["category"],
    "top_category_by_age": ["age_group"],
    "users_joined_by_year": ["year_joined"],
    "median_followers_by_age": ["age_group"],
    "median_followers_by_join_year": ["year_joined"],
    "median_followers_by_age_and_join_year": ["age_group", "year_joined"],
}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    yield from run_cases_concurrently(
        request,
        lambda name, data: CollectedResult.of(QUERIES[name](spark, folders[data])),
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_query_matches_reference_sql(result_of, folders, name, data):
    assert_matches_sql(
        result_of(name=name, data=data), folders[data], EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", SORT_COLUMNS)
@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_reports_are_sorted_with_nulls_first(result_of, name, data):
    sort_keys = [
        [(row[column] is not None, row[column]) for column in SORT_COLUMNS[name]]
        for row in result_of(name=name, data=data).rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_empty_result(result_of, name, data):
    rows = result_of(name=name, data=data).rows
    if name == "missing_value_profile":
        assert [row.row_count for row in rows] == [0] * 22
    else:
        assert rows == []
