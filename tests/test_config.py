"""The shared-folder rule and session settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mentionflow import config
from mentionflow.functions.timegrain import time_slot


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


def _session(master: str, conf: dict | None = None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=_Conf(conf or {}), sparkContext=context)


def test_cluster_requires_a_named_shared_folder():
    with pytest.raises(RuntimeError):
        config.shared_dir(_session("yarn"))
    assert config.shared_dir(_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/x/"})) == "hdfs:///shared/x"


def test_local_mode_gets_a_fresh_folder_once():
    session = _session("local[4]")
    first = config.shared_dir(session)
    assert first and config.shared_dir(session) == first


def test_run_dirs_are_fresh(spark):
    assert config.run_dir(spark, "job") != config.run_dir(spark, "job")


def test_sessions_are_pinned_to_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_slot_width_not_dividing_the_hour_is_a_plain_floor(spark):
    df = spark.createDataFrame([("2013-01-04 10:59:00",)], "t string").select(F.to_timestamp("t").alias("t"))
    assert df.select(time_slot(F.col("t"), 7)).first()[0] == "20130104105600"
    with pytest.raises(ValueError):
        time_slot(F.col("t"), 90)
