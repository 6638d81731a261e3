"""Test that intermediate results are written to the session's configured shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from barwright.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    iterate_until_done,
    new_output_path,
    get_shared_folder,
)


def test_checkpoints_and_scratch_paths_use_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    assert checkpoint(session.range(5)).count() == 5 and list(tmp_path.rglob("part-*"))
    assert new_output_path(session, "any").startswith(str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1


def test_iterative_joins_stay_cheap_to_plan_and_clean_up_intermediate_state(spark):
    def self_join_and_increment(df):
        return (
            df.join(df, "id").join(df, "id").join(df, "id").selectExpr("id + 1 AS id")
        )

    paths_before = set(Path(get_shared_folder(spark)).glob("barwright/*"))
    assert (
        iterate_until_done(
            spark.range(1), [self_join_and_increment], lambda df: df.first().id == 16
        )
        .first()
        .id
        == 16
    )
    assert set(Path(get_shared_folder(spark)).glob("barwright/*")) == paths_before


def test_cluster_requires_shared_folder_setting():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
