"""Run small Spark jobs concurrently, since running them serially would leave most cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 6


@contextmanager
def run_together(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    job: Callable[[SparkSession, str], object],
    settings: Mapping[str, str],
) -> Iterator[dict[str, Future]]:
    """Run ``job`` in a separate session for the ``name`` parameter of each test using the fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_job(name: str) -> object:
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        return job(session, name)

    # Call foreachBatch once up front: PySpark's initialisation on first use is not thread-safe.
    spark.readStream.load(format="rate").writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        names = [test.callspec.params["name"] for test in tests]
        yield {name: pool.submit(run_job, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
