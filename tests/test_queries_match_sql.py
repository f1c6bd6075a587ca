"""Compare every query that can be expressed in SQL against its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from partsdock import jobs
from partsdock.jobs import estimates, intake
from tests.support import bag, run_sql, write_tables

SQL_BACKED_JOBS = {
    name: job
    for name, job in jobs.discover_jobs().items()
    if (files(jobs) / "sql" / f"{name}.sql").is_file()
}

# Queries with a dedicated code path for skewed keys.
SCALE_SENSITIVE_QUERIES = (
    "append_to_batch",
    "cleanup_stale_assets",
    "interchange_groups",
    "item_status_history",
    "overlapping_offers",
    "price_changes",
    "price_outliers",
    "pricing_review_lag",
    "resubmission_recovery",
    "tier_conflicts",
    "vendor_intake_scorecard",
)


def run_selected_queries(request, spark, source: str) -> dict:
    """Concurrently run the queries for this module's selected tests that use the requesting fixture."""

    def run_query(name: str) -> tuple:
        result_df, (expected_columns, expected_rows) = SQL_BACKED_JOBS[name](
            spark, source
        ), run_sql(source, name)
        return (result_df.columns, bag(result_df)), (
            expected_columns,
            bag(expected_rows),
        )

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = [
        item.callspec.params["name"]
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_data):
    return run_selected_queries(request, spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def on_messy_data(request, spark, messy):
    return run_selected_queries(request, spark, messy)


@pytest.fixture(scope="module")
def on_hot_groups(request, spark, messy, configured, as_if_huge):
    with configured(as_if_huge):
        return run_selected_queries(request, spark, messy)


def assert_same_rows(actual: tuple, expected: tuple) -> None:
    (actual_columns, actual_rows), (expected_columns, expected_rows) = actual, expected
    assert actual_columns == expected_columns
    assert expected_rows, "the data should give this query something to find"
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_matches_sql_on_sample_data(name, on_sample_data):
    assert_same_rows(*on_sample_data[name].result())


@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_matches_sql_on_messy_data(name, on_messy_data):
    assert_same_rows(*on_messy_data[name].result())


@pytest.mark.parametrize("name", SCALE_SENSITIVE_QUERIES)
def test_matches_sql_with_skew_handling(name, on_hot_groups):
    assert_same_rows(*on_hot_groups[name].result())


def test_reports_include_grand_total_row_for_empty_input(spark, tmp_path):
    source = write_tables(tmp_path)
    assert bag(intake.vendor_intake_scorecard(spark, source)) == bag(
        run_sql(source, "vendor_intake_scorecard")[1]
    )
    assert bag(estimates.approx_distinct_products(spark, source)) == bag(
        [("all", None, None, 0, 0)]
    )
