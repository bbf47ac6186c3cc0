"""Training jobs end to end on small made-up tables."""

from __future__ import annotations

import random

import pytest
from reelrank.plans import appending, loading, recommending, storage
from reelrank.sources import tables


def ratings(spark, extra=()):
    rnd = random.Random(1)
    rows = [(u, i, float(1 + (u + i) % 5), rnd.randrange(10**9)) for u in range(1, 30) for i in range(1, 20) if rnd.random() < 0.6]
    return spark.createDataFrame(rows + list(extra), "user_id int, item_id int, rating double, ts long")


def test_appends_are_stored_once_and_stay_in_the_test_split(spark, small):
    out = storage.new_folder(spark, "test-append")
    first = appending.append_ratings(spark, small, out=out).count()
    assert appending.append_ratings(spark, small, out=out).count() == first > tables.ratings(spark, small).count()
    grown = appending.append_ratings(spark, small, out=out)
    folder = storage.new_folder(spark, "test-tables")
    grown.write.parquet(f"{folder}/ratings.parquet")
    assert tables.ratings(spark, folder).where("split_key > 9").count() == first - tables.ratings(spark, small).count()


def test_an_unreadable_table_of_applied_events_stops_the_job(spark, small, tmp_path):
    (tmp_path / "seed").mkdir()
    (tmp_path / "seed" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception):
        appending.apply_events(tables.rating_events(spark, small), f"file://{tmp_path}/seed", f"file://{tmp_path}/ratings")
    assert not (tmp_path / "ratings").exists()


def test_reruns_replace_their_output(spark, small):
    for job in (recommending.batch_recommend, loading.build_split_tables, loading.dedup_catalog, appending.apply_rating_events):
        first = job(spark, small)
        files, rows = {f.rsplit("/", 1)[0] for f in first.inputFiles()}, first.count()
        again = job(spark, small)
        assert {f.rsplit("/", 1)[0] for f in again.inputFiles()} == files and again.count() == rows
