"""Fixtures shared by all tests. `TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.messy_shop import write_messy_shop
from tilltrace.operators.slices import MIN_SLICE_ROWS_SETTING
from tilltrace.runtime.session import build_session
from tilltrace.sources.protocol import build_standard_flow_steps

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone to expose results that depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def flow_steps(spark: SparkSession) -> DataFrame:
    return build_standard_flow_steps(spark)


@pytest.fixture(scope="session")
def messy_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables with ties, nulls, duplicates, late rows and skew towards one user."""
    data_dir = str(tmp_path_factory.mktemp("messy_shop"))
    write_messy_shop(spark, data_dir)
    return data_dir


@pytest.fixture(params=["shop", "messy"])
def either_shop(request: pytest.FixtureRequest, data_root: str, messy_shop: str) -> str:
    """Parametrize a test over the standard and messy shop datasets."""
    return f"{data_root}/sf0.01" if request.param == "shop" else messy_shop


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that timelines split keys into slices as they would at scale."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
