"""Tests for checkpoint storage, concurrent actions and session configuration."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import materialize, get_checkpoint_dir
from tilltrace.runtime.session import read_with_defaults


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_read_with_defaults_preserves_caller_overrides_alongside_application_settings(
    spark,
):
    overrides = {"spark.sql.files.openCostInBytes": "1m", "spark.executor.memory": "3g"}
    caller_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, overrides
    )
    defaults = {
        "spark.sql.files.openCostInBytes": "2m",
        "spark.sql.files.maxPartitionBytes": "8m",
    }
    settings_df = read_with_defaults(
        caller_session,
        defaults,
        lambda session: session.createDataFrame(
            [tuple(map(session.conf.get, defaults))]
        ),
    )
    assert settings_df.sparkSession is caller_session
    assert tuple(settings_df.first()) == ("1m", "8m")
