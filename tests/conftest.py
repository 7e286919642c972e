from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import settings, write_tables
from tillwise.filesystem import Folder
from tillwise.plans.skew import HOT_KEY_MIN_ROWS_CONF
from tillwise.session import build_session

_RESULT_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        local_cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "3g",
            # Use a time zone with DST to verify that store-local timestamps are never converted through it.
            "spark.sql.session.timeZone": "America/New_York",
            # The remaining settings reduce per-query overhead, since the tests run many tiny queries.
            "spark.sql.shuffle.partitions": "4",
            "spark.tillwise.shards": "2",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic retail dataset with 600 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case dataset with many ties, nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def chain(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new data directory, creating all other tables empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"chain-{next(counter)}", **tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def sliced_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Force skew handling on tiny tables, so that hot keys are split into several slices as on a cluster."""
    with settings(
        spark,
        {
            HOT_KEY_MIN_ROWS_CONF: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def pruned_lookups(spark: SparkSession) -> Iterator[None]:
    """Force key lookups on tiny tables to push a filter down to the scan, as they do on large tables."""
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a one-time failure just before, or `after`, the n-th commit from now.

    Pass `within` to count only the commits under that directory.
    """
    original_create_text = Folder.create_text
    failures = []

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        fail_after_flags = [
            after
            for within, countdown, after in failures
            if folder.path(name).startswith(within) and next(countdown) == 1
        ]
        if all(fail_after_flags):
            original_create_text(folder, name, text)
        if fail_after_flags:
            raise InterruptedError("stopped by the test")

    def inject_failure(number: int, *, after: bool = False, within: str = "") -> None:
        failures.append((within, count(number, -1), after))

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
    return inject_failure


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write, including staged intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[..., None]], None]:
    """Run `check(**parameters)` concurrently for all selected cases of a test; each case reports its own result.

    Tiny Spark jobs spend most of their time on planning and scheduling, so this is several times faster.
    """

    def run(check: Callable[..., None]) -> None:
        if _RESULT_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_RESULT_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_RESULT_KEY].result()

    return run
