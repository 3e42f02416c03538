from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.runtime.session import build_session
from tests.helpers import get_sample_data_dir, write_source
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Use a time zone with DST, far from the data's, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sources(tmp_path_factory):
    """Return the raw table directories for the sample, edge-case and empty datasets."""
    return {
        "sample": get_sample_data_dir(),
        "odd": write_source(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Map each (`job`, `tables`) case selected in this module to a future of its result columns and rows.

    There are many small jobs, so they run concurrently.
    """

    def run_job(job, dataset):
        result = job(spark, sources[dataset])
        return result.columns, result.collect()

    items = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in items
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
