"""Tests for the shared folder, checkpointing and preservation of Spark session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import make_reading, settings
from wattloom.plans.grid import fuel_mix_table
from wattloom.session import (
    SESSION_SETTINGS,
    SHARED_FOLDER_SETTING,
    pin,
    get_shared_folder,
)


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_session_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))
    assert (
        get_shared_folder(
            mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_pin_writes_checkpoint_to_shared_folder(spark):
    get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    df = pin(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - paths_before and df.count() == 3


def test_job_does_not_modify_session_settings(spark, source):
    tuning_settings = {
        name: value
        for name, value in SESSION_SETTINGS.items()
        if "adaptive" in name or "files" in name
    }
    with settings(spark, tuning_settings):
        for name in tuning_settings:
            spark.conf.unset(name)
        conf_before = spark.conf.getAll
        fuel_mix_table(
            spark, source.add("facility_readings", [make_reading(1)])
        ).collect()
        assert spark.conf.getAll == conf_before
