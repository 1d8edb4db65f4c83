from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerhound.session import (
    CHECKPOINT_SETTING,
    map_concurrently,
    materialize_as_table,
    new_work_folder,
    scratch_space,
    get_shared_folder,
)


def test_work_folders_are_under_configured_shared_folder(spark):
    assert new_work_folder(spark, "trial").startswith(
        f"{spark.conf.get(CHECKPOINT_SETTING)}/trial-"
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    persistent_df = materialize_as_table(spark.range(3))
    with scratch_space(spark):
        (temp_df,) = map_concurrently(spark, materialize_as_table, [spark.range(3)])
        assert temp_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in temp_df.inputFiles()
    )
    assert persistent_df.count() == 3


def test_cluster_does_not_fall_back_to_local_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "trial")
    try:
        results = map_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("purpose")), range(3)
        )
    finally:
        sc.setLocalProperty("purpose", None)
    assert results == [(0, "trial"), (1, "trial"), (2, "trial")]
