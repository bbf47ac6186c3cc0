"""Physical plans: filters reach the scan, top-k stays in the JVM, no cross products."""

from __future__ import annotations

import contextlib
import io

from reelrank.operators import scoring
from reelrank.plans import recommending, splitting
from reelrank.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_one_user_recommendation_plan(spark, small):
    text = plan(recommending.recommend(spark, small))
    assert "TakeOrderedAndProject" in text or "WindowGroupLimit" in text
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython"):
        assert forbidden not in text
    assert "LeftAnti" in text


def test_history_filter_reaches_the_scan(spark, small):
    text = plan(recommending.user_history(spark, small, 7))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in text


def test_split_reads_only_needed_columns(spark, small):
    text = plan(splitting.validation_split(spark, small))
    assert "ReadSchema: struct<user_id:int,item_id:int,rating:double,ts:bigint>" in text


def test_item_blocks_share_one_shuffle_of_users(spark, small):
    items = recommending.candidate_factors(recommending.candidates(spark, small), tables.item_factors(spark, small))
    blocks = scoring.item_blocks(items, max_block_bytes=2_000)
    assert len(blocks) > 1
    ranked = scoring.top_k_with_blocks(tables.user_factors(spark, small), blocks, 50)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    # Every block scores the same hashed user rows: one shuffle, reused.
    assert "ReusedExchange" in text
    assert text.count("MapInPandas") == len(blocks)
