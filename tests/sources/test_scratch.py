from types import SimpleNamespace

import pytest

from wreckon.sources.paths import create_temp_folder
from wreckon.sources.scratch import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))


def test_blank_output_dir_is_rejected(spark):
    with pytest.raises(ValueError, match="output_dir"):
        resolve_output_folder(spark, "", "result")
