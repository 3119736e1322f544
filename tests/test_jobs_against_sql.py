"""Compare each job that has a reference SQL query with that query's result in DuckDB.

The edge-case dataset also runs under adverse conditions: broadcasts disabled, salted joins, split
window partitions, a time zone with daylight saving, and out-of-order stream delivery.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.comparing import assert_matches_sql, force_large_table_paths
from wardhouse.catalog import all_jobs
from wardhouse.expected import get_reference_query
from wardhouse.learning import jobs as learning

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_query(job)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, sample_data, awkward_dir, empty_dir
) -> Iterator[Callable[[str], None]]:
    """Run the selected comparisons on one dataset, four at a time because small jobs leave cores idle.

    ML jobs run serially: the first use of Spark ML registers serializers in the JVM, which can truncate
    the results that another thread is collecting.
    """
    data_dir = {
        "sample": str(sample_data / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    is_edge_case = request.param == "awkward"
    session = spark.newSession()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        options = (
            {"in_order": False} if is_edge_case and name.startswith("stream_") else {}
        )
        assert_matches_sql(session, JOBS_WITH_SQL[name], data_dir, **options)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if is_edge_case:
            force_large_table_paths(session.conf.set, monkeypatch)
            session.conf.set("spark.sql.session.timeZone", "America/New_York")
        futures = {
            name: pool.submit(compare, name)
            for name in selected_jobs
            if not hasattr(learning, name)
        }

        def check_job(name: str) -> None:
            if name in futures:
                return futures[name].result()
            wait(futures.values())
            return compare(name)

        yield check_job
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons(name)
