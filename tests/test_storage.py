"""Tables that jobs store on the way are deleted, their output stays."""

from __future__ import annotations

import os

import pytest

from reelrank.plans import recommending, storage


def _tables(spark) -> set[str]:
    root = storage.shared_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if name != "jobs"}


def test_temporary_tables_last_as_long_as_their_block(spark):
    before = _tables(spark)
    with storage.temporary_tables(spark):
        outer = storage.stored(spark.range(3), "outer")
        with storage.temporary_tables(spark):
            storage.stored(spark.range(3), "inner")
        assert outer.count() == 3
        assert len(_tables(spark) - before) == 1
    assert _tables(spark) == before
    kept = storage.stored(spark.range(3), "kept")
    assert kept.count() == 3 and len(_tables(spark) - before) == 1


def test_temporary_tables_go_when_the_block_fails(spark):
    before = _tables(spark)
    with pytest.raises(ValueError), storage.temporary_tables(spark):
        storage.stored(spark.range(3), "lost")
        raise ValueError
    assert _tables(spark) == before


def test_jobs_leave_only_their_output(spark, small, tmp_path):
    before = _tables(spark)
    found = recommending.batch_recommend(spark, small, out=str(tmp_path / "lists"))
    assert _tables(spark) == before
    assert found.count() == spark.read.parquet(str(tmp_path / "lists")).count() > 0
