"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.hostile_tables import (
    BROKEN_OFFSETS,
    generate_adversarial_rows,
    with_invalid_date_keys,
    write_tables,
)

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

SYNTHETIC_TABLES = {
    "hostile": generate_adversarial_rows(0),
    "broken_offsets": generate_adversarial_rows(1, BROKEN_OFFSETS),
    "undated": with_invalid_date_keys(generate_adversarial_rows(2)),
    "empty": {},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .appName("tableferry-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # These three settings avoid most of the compilation overhead of many short queries.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["given", *SYNTHETIC_TABLES])
def tables(request, spark, data_root, tmp_path_factory) -> Path:
    """Return a folder of all source tables, parametrized over provided and synthetic datasets."""
    if request.param == "given":
        return data_root / "sf0.01"
    return write_tables(
        tmp_path_factory.mktemp(request.param), SYNTHETIC_TABLES[request.param]
    )
