"""JSON documents: valid, escaped, nulls kept, empty arrays for users without rows."""

from __future__ import annotations

import json
from reelrank.plans import recommending

RANKED = "user_id int, rank int, item_id int, title string, year string, poster string, plot string, score double"


HISTORY = "user_id int, item_id int, title string, year string, poster string, plot string, rating double"


def test_exports_agree_with_the_row_answers(spark, small):
    from reelrank.plans import recommending

    recs = recommending.batch_recommend(spark, small).collect()
    arrays = {r.user_id: r for r in recommending.export_json(spark, small).collect()}
    by_user = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r)
    for user, row in arrays.items():
        docs = json.loads(row.json)
        expected = by_user.get(user, [])
        assert row.n == len(docs) == len(expected)
        assert [d["id"] for d in docs] == [str(r.item_id) for r in expected]
        assert [float(d["rating"]) for d in docs] == [r.score for r in expected]

    history = recommending.history_for_requests(spark, small).collect()
    exported = {(r.user_id, r.page): json.loads(r.json) for r in recommending.export_history_json(spark, small).collect()}
    assert sum(len(v) for v in exported.values()) == len(history)
    assert sorted((u, d["id"]) for (u, _), docs in exported.items() for d in docs) == sorted(
        (r.user_id, str(r.item_id)) for r in history
    )


def test_exported_arrays_are_stored_and_documents_compressed(spark, small, tmp_path):
    found = recommending.export_json(spark, small, out=str(tmp_path))
    assert list((tmp_path / "documents").glob("*.gz"))
    documents = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/documents").collect()]
    assert {d["user_id"]: d["items"] for d in documents} == {r.user_id: json.loads(r.json) for r in found.collect()}
    assert spark.read.parquet(f"{tmp_path}/arrays").count() == found.count()


def test_enriched_ratings_keep_the_rows_of_an_item_together(spark, small, tmp_path):
    recommending.enrich_ratings(spark, small, out=str(tmp_path / "out"))
    for part in (tmp_path / "out").glob("*.parquet"):
        items = [r.item_id for r in spark.read.parquet(str(part)).select("item_id").coalesce(1).collect()]
        assert items == sorted(items)
