"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from aislewise.execution import BROADCAST_THRESHOLD_KEY
from aislewise.session import build_session
from tests.support import tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    # Jobs on tiny tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
    jvm_settings = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    }
    session = build_session(local_cores=4, local_memory="4g", settings=jvm_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with the default join settings, and again with broadcast joins disabled."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield request.param
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions with AQE coalescing disabled, so tests can inspect the row distribution."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield 16
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_dir():
    """Sample dataset with about 300 customers and 2,000 baskets."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample dataset with about 3,000 customers: too many for exact model summaries, but few enough to brute-force."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_rows(small_dir)
    )


@pytest.fixture(scope="session")
def meagre_dir(small_dir, tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("meagre"), tables.make_minimal_rows(small_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in tables.ALL_TABLES}
    )
