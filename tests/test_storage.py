from types import SimpleNamespace

import pytest

from caremart.session import run_concurrently
from caremart.storage import materialize, create_scratch_location


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_location_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_location(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_local_session_gets_scratch_location_without_being_modified():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert create_scratch_location(
        SimpleNamespace(conf={}, sparkContext=context), "anything"
    ).uri
