"""Query tests and their fixtures for the sample, edge-case and empty extracts."""

import itertools
import json
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from sojourn.cli import named_queries
from tests.odd_extract import generate_edge_case_tables, write_extract
from tests.support import assert_same_rows, collect_tuples

QUERIES = named_queries()
PACKAGES = {
    name: query.__module__.removesuffix(".queries") for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files(PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]
NON_EMPTY_EXTRACTS = ["sample", "odd"]

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "stage_counts": [(0,) * 8],
    "session_rule_checks": [
        (rule, 0, 0, None)
        for rule in "key_format user_present start_present end_present duration_range page_count "
        "action_count device_present".split()
    ],
}


@pytest.fixture(scope="module")
def extracts(spark, sample_extract, tmp_path_factory):
    return {
        "sample": sample_extract,
        "odd": write_extract(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, extracts):
    """Start the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name, extract):
        result_df = QUERIES[name](spark, extracts[extract])
        return result_df.columns, collect_tuples(result_df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["extract"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, extract):
    return runs[name, extract].result()


@pytest.mark.parametrize("extract", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result, name, extract):
    assert_same_rows(result[1], EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, []))
