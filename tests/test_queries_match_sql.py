"""Compare each query with its reference SQL, run in DuckDB, on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardrisk.plans import catalog
from cardrisk.plans.sql import list_sql_queries, load_sql
from cardrisk.runtime import scratch_scope
from cardrisk.schemas import DataError
from tests.support import assert_same_rows, run_duckdb_query

# Spark session fixture for each dataset. The edge-case dataset exercises the query plans meant for large inputs.
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "sliced_spark",
    "empty_dir": "spark",
}
QUERIES_REQUIRING_ROWS = {"build_features", "deploy_tuned_policy", "tune_threshold"}


def _run_query(session, name, data_dir):
    with scratch_scope(session):
        return catalog()[name](session, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request):
    """Yield a future for each selected query. Query planning dominates the runtime, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["folder"], case["name"]): pool.submit(
                _run_query,
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["folder"]]),
                case["name"],
                request.getfixturevalue(case["folder"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql(request, results, name, folder):
    future = results[folder, name]
    if folder == "empty_dir" and name in QUERIES_REQUIRING_ROWS:
        assert isinstance(future.exception(), DataError)
        return
    actual = future.result()
    expected = run_duckdb_query(request.getfixturevalue(folder), load_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows or folder == "empty_dir"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
