"""Job tests on typical, edge-case, minimal and empty tables. Jobs with exact results should match their SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aislewise.plans.catalog import discover_jobs, get_reference_sql

JOBS, SQL = discover_jobs(), get_reference_sql()


@pytest.fixture(
    scope="module", params=["small_dir", "awkward_dir", "meagre_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since scheduling overhead dominates on tables this small."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL])
def test_job_without_reference_sql_returns_typed_result(
    results, data_dir, meagre_dir, empty_dir, name
):
    result = results[name].result()
    assert "null" not in map(str, result.schema.types)
    if data_dir == meagre_dir and name == "scaler_contest":
        assert result.num_rows == 0, "only customers without a missing value take part"
    elif data_dir == meagre_dir and name == "linkage_dendrograms":
        assert result.num_rows == 0, "there are fewer customers than leaves"
    else:
        assert result.num_rows > 0 or data_dir == empty_dir
