"""Test session configuration and the shared folder for intermediate results."""

from unittest.mock import Mock

import pytest

from gridmetrics.analytics.windows import window_averages
from gridmetrics.session import (
    SHARED_FOLDER_SETTING,
    default_settings,
    materialize,
    get_shared_folder,
    stage_to_parquet,
)
from gridmetrics.sources.tables import Tables
from tests.builders import reading, readings


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file for file in stage_to_parquet(spark.range(3)).inputFiles()
    )
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark, configure):
    user_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    configure(user_key, 7)
    with default_settings(spark, {user_key: "1", unset_key: "1"}):
        assert [spark.conf.get(user_key), spark.conf.get(unset_key)] == ["7", "1"]
    assert [spark.conf.get(user_key), spark.conf.get(unset_key, None)] == ["7", None]


def test_non_utc_time_zone_raises_until_source_tables_are_opened(
    spark, configure, empty_tables
):
    readings_df = readings(spark, [reading(0)])
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    with pytest.raises(ValueError, match="use_utc"):
        window_averages(readings_df)
    Tables(spark, empty_tables)
    assert window_averages(readings_df).count() == 1
