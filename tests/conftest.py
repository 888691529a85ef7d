"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowtide.operators import fits, joins, multiset, slices
from flowtide.sources.warehouse import Warehouse
from tests.hostile import write_adversarial_tables

# The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Without its native library, Hadoop spawns a subprocess for every local file it writes.
PROCESS_LAUNCH_JVM_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_STARTUP_JVM_OPTIONS} {PROCESS_LAUNCH_JVM_OPTIONS}",
        )
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a large, fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Return the dataset with extra nulls and duplicate rows and keys, or else the smallest one."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def _computed_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, _computed_cases):
    """Provide a helper that returns ``compute(name)`` for the current parametrized case.

    All selected cases of the test are computed concurrently. Small Spark jobs spend most of their
    time waiting, so this is several times faster than running the cases sequentially.
    """

    def get_result(compute):
        if request.function not in _computed_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                _computed_cases[request.function] = {
                    case: pool.submit(compute, case.callspec.params["name"])
                    for case in cases
                }
        return _computed_cases[request.function].pop(request.node).result()

    return get_result


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans: disable auto-broadcast and coalescing, and lower skew thresholds."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(fits, "MOST_PACKED_POINTS", 100)
    monkeypatch.setattr(multiset, "COPIES_PER_TASK", 1)
    monkeypatch.setattr(slices, "LEAST_ROWS_PER_SLICE", 1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
