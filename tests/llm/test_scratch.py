from __future__ import annotations

import pytest

from shelfcast.llm.scratch import scratch_tables
from shelfcast.sources.files import list_names
from shelfcast.sources.workspace import materialize, get_shared_folder


def test_cleanup_on_error_removes_only_scratch_tables(spark):
    materialized_df = materialize(spark.range(3))
    names_before = list_names(spark, get_shared_folder(spark))
    with pytest.raises(RuntimeError), scratch_tables(spark) as save:
        assert save(materialized_df).count() == 3
        assert len(list_names(spark, get_shared_folder(spark))) == len(names_before) + 1
        raise RuntimeError
    assert list_names(spark, get_shared_folder(spark)) == names_before
    assert materialized_df.count() == 3
