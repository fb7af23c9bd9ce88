import gc
from pathlib import Path
from urllib.parse import urlparse

from chalkline.workspace import (
    IterationStateStore,
    materialize_to_table,
    run_folder,
    scratch_space,
)


def test_state_store_retains_only_latest_state_and_preserves_other_tables(spark):
    with scratch_space(spark):
        scratch_dir = Path(urlparse(run_folder(spark)).path).parent
        state_store = IterationStateStore()
        state_df = initial_df = materialize_to_table(spark.range(3))
        for _ in range(4):
            state_df = state_store.store(state_df.selectExpr("id + 1 AS id"))
        del state_store
        gc.collect()

        assert len([*scratch_dir.iterdir()]) == 2
        assert sorted(row.id for row in state_df.union(initial_df).collect()) == [
            0,
            1,
            2,
            4,
            5,
            6,
        ]
    assert not scratch_dir.exists()
