"""Tests for intermediate storage locations and atomic publishing without overwrites."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hemline.session import build_session
from hemline.sources.folders import (
    get_latest_version_path,
    get_next_version_path,
    atomic_publish,
    read_json,
    write_json,
)
from hemline.workspace import (
    CHECKPOINT_SETTING,
    map_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def _mock_cluster_session(settings):
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_session_defaults_do_not_override_existing_config(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    assert build_session().conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and spark.conf.get(CHECKPOINT_SETTING) in first


def test_cluster_uses_configured_checkpoint_dir():
    session = _mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///checkpoints"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(_mock_cluster_session({}))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_version_is_visible_only_after_publish_completes(spark, tmp_path):
    base_dir = str(tmp_path / "with space")
    for version in (1, 2):
        previous_path = get_latest_version_path(spark, base_dir)
        with atomic_publish(
            spark, get_next_version_path(spark, base_dir)
        ) as staging_dir:
            write_json(spark, f"{staging_dir}/about.json", {"number": version})
            assert get_latest_version_path(spark, base_dir) == previous_path
        assert read_json(
            spark, f"{get_latest_version_path(spark, base_dir)}/about.json"
        ) == {"number": version}


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("precious")
    with pytest.raises(FileExistsError), atomic_publish(spark, str(tmp_path)):
        pass
    assert (tmp_path / "keep.txt").read_text() == "precious"


def test_publish_fails_if_concurrent_run_publishes_first(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(FileExistsError), atomic_publish(spark, path) as staging_dir:
        write_json(spark, f"{staging_dir}/about.json", {})
        Path(path).mkdir()
    assert [entry.name for entry in tmp_path.rglob("*")] == ["result"]
