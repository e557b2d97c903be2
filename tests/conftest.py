"""Shared fixtures: the Spark session and the input tables for job tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from clustermill.session import get_session
from tests.helpers import connect_duckdb
from tests.made_up_tables import write_tables

# Short jobs finish before the optimizing JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def data_dir(request, tmp_path_factory):
    """Return the input table directory for the selected dataset.

    A test module sets ``TABLES`` to ``made-up`` (synthetic data) or to the name of a subdirectory
    of ``TEST_DATA_DIR``. The ``TEST_TABLES`` environment variable overrides it. If
    ``TEST_DATA_DIR`` is unset, every module uses the synthetic tables.
    """
    dataset = os.environ.get("TEST_TABLES") or getattr(
        request.module, "TABLES", "sf0.01"
    )
    if dataset != "made-up" and "TEST_DATA_DIR" in os.environ:
        return str(Path(os.environ["TEST_DATA_DIR"], dataset))
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def outcome(request, spark, data_dir):
    """Yield a function that returns a job's result and the isolated session holding its views.

    On small tables a single job leaves most cores idle, so all of the test module's ``JOBS`` are
    submitted up front and run concurrently, unless tests are filtered with ``-k``.
    """

    @cache
    def run_job(job):
        session = spark.newSession()
        return job(session, data_dir).toArrow(), session

    jobs = [] if request.config.option.keyword else request.module.JOBS
    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in jobs}
        yield lambda job: (
            run_job(job) if not jobs or futures[job].cancel() else futures[job].result()
        )
        pool.shutdown(cancel_futures=True)
