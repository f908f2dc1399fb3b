"""Check every entry point that has reference SQL against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import discover_entry_points
from tallyhouse.crosscheck import load_expected_sql
from tests.event_log import UNSCALABLE_OPERATORS
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_executed_plan

CASES = [
    (name, dataset)
    for dataset in ("sample data", "awkward data planned as if large")
    for name, entry_point in discover_entry_points().items()
    if load_expected_sql(entry_point)
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir):
    """Yield futures for the selected cases, which run concurrently because each uses only about one core."""
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_session.conf.set(*setting)

    def run_case(name, dataset):
        session, data_dir = (
            (spark, str(data_root / "sf0.001"))
            if dataset == "sample data"
            else (large_data_session, awkward_dir)
        )
        result_df = discover_entry_points()[name](session, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df), data_dir

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=" on ".join)
def test_result_matches_reference_sql(outcomes, case):
    result, plan, data_dir = outcomes[case].result()
    assert_matches_sql(discover_entry_points()[case[0]], result, data_dir)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)
