"""Taking in new ratings: appends to the seed and ratings tables and the answers right after.

New ratings arrive as rating events (possibly delivered twice). They change
histories, split sizes and the seed user's exclusions at once; the model
only at the next fit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import is_test, is_train, is_validation
from reelrank.operators import appends, candidates as cand, scoring, splits
from reelrank.plans import recommending
from reelrank.plans.loading import CATALOG_LINES_SQL, METADATA_LOOKUP_SQL
from reelrank.plans.splitting import SEED_TABLE_SQL
from reelrank.plans.storage import append_table, job_folder, shared_root
from reelrank.sources import tables


def _routed(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    return appends.route_events(tables.rating_events(spark, folder), split)


def _seed(spark, folder):
    return splits.seed_table(tables.personal_ratings(spark, folder))


def _grown_seed(spark: SparkSession, folder: str) -> DataFrame:
    return appends.append_seed_ratings(_seed(spark, folder), _routed(spark, folder))


def _grown_ratings(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    return appends.append_ratings(tables.ratings(spark, folder), _routed(spark, folder, split))


def append_seed_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the seed user's distinct new ratings, unchecked, and return the whole seed table.

    New rows go to the append-only table ``out/seed``, which belongs to the
    stored seed table; running the job again on the same ``out`` adds nothing.
    """
    out = out or job_folder(spark, "appended-test", folder)
    apply_events(tables.rating_events(spark, folder), f"{out}/seed", f"{out}/ratings")
    return appends.append_seed_ratings(_seed(spark, folder), spark.read.parquet(f"{out}/seed"))


def append_ratings(spark: SparkSession, folder: str, split: str = "test", out: str | None = None) -> DataFrame:
    """Append other users' distinct new ratings, keyed by their clock, and return the whole ratings table.

    New rows go to the append-only table ``out/ratings``, which belongs to the
    stored ratings table; running the job again on the same ``out`` adds nothing.
    """
    out = out or job_folder(spark, f"appended-{split}", folder)
    apply_events(tables.rating_events(spark, folder), f"{out}/seed", f"{out}/ratings", split)
    return appends.append_ratings(tables.ratings(spark, folder), spark.read.parquet(f"{out}/ratings"))


def apply_events(events: DataFrame, seed_path: str, ratings_path: str, split: str = "test") -> DataFrame:
    """Append each event not applied before to the seed or ratings table; return the applied rows.

    Idempotent by ``event_id``: events already present in either table's
    ``event_id`` column are skipped (a left-anti join against the ids
    already written, which are one narrow column), so rerunning the same
    batch appends nothing. Earlier files are never rewritten.
    """
    spark = events.sparkSession
    shared_root(spark)
    routed = appends.route_events(events, split)
    done = _applied_ids(spark, [seed_path, ratings_path])
    if done is not None:
        routed = routed.join(done, "event_id", "left_anti")
    routed = routed.checkpoint()
    append_table(routed.where(F.col("target") == appends.SEED), seed_path)
    append_table(routed.where(F.col("target") == appends.RATINGS), ratings_path)
    return routed


def _applied_ids(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.parquet(path).select("event_id"))
        except AnalysisException as e:
            # Only a table that is not there yet has no ids; any other failure must not append twice.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def apply_rating_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch job: route every distinct event once into ``out/seed`` and ``out/ratings``.

    Returns the content of both tables after the run, one row per event.
    """
    out = out or job_folder(spark, "applied_events", folder)
    apply_events(tables.rating_events(spark, folder), f"{out}/seed", f"{out}/ratings")
    return spark.read.parquet(f"{out}/seed").unionByName(spark.read.parquet(f"{out}/ratings"))


def candidates_after_append(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog items minus every item of the grown seed table (zero and NaN appends included)."""
    excluded = cand.rated_items(_grown_seed(spark, folder))
    return recommending.candidates(spark, folder, excluded=excluded)


def history_after_append(spark: SparkSession, folder: str, u: int = 7) -> DataFrame:
    """A user's history right after the appends."""
    if u == 0:
        return _grown_seed(spark, folder)
    rows = _grown_ratings(spark, folder).where(F.col("user_id") == F.lit(u))
    return rows.select("user_id", "item_id", "rating")


def split_counts_after_append(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Split sizes once the events are appended (seed appends count as training rows)."""
    grown = _grown_ratings(spark, folder, split).select("split_key", F.lit(False).alias("_seed"))
    seeds = _grown_seed(spark, folder).select(
        F.lit(None).cast("bigint").alias("split_key"), F.lit(True).alias("_seed")
    )
    rows = grown.unionByName(seeds)
    return rows.agg(
        F.count_if(F.col("_seed") | is_train("split_key")).cast("bigint").alias("n_train"),
        F.count_if(is_validation("split_key")).cast("bigint").alias("n_validation"),
        F.count_if(is_test("split_key")).cast("bigint").alias("n_test"),
    )


def recommend_after_append(spark: SparkSession, folder: str, u: int = 0, k: int = recommending.TOP_K) -> DataFrame:
    """The enriched top k for one user with the seed user's new ratings excluded; scores unchanged."""
    cands = candidates_after_append(spark, folder)
    scored = scoring.score_user(u, cands, tables.user_factors(spark, folder), tables.item_factors(spark, folder))
    return recommending.enrich_ranked(scoring.top_k(scored, k), recommending._lookup(spark, folder))


# Reference SQL (DuckDB dialect): one row per event id; the seed user's
# events join the seed table, everyone else's join the ratings table keyed
# by the raw millisecond clock.
EVENTS_SQL = """
SELECT event_id, arg_min(user_id, received_at) AS user_id, arg_min(item_id, received_at) AS item_id,
       arg_min(rating, received_at) AS rating, arg_min(ts_ms, received_at) AS ts_ms
FROM rating_events GROUP BY event_id
"""

APPLY_RATING_EVENTS_SQL = f"""
SELECT event_id, user_id, item_id, rating, ts_ms,
       CASE WHEN user_id = 0 THEN 'seed' ELSE 'ratings' END AS target, ts_ms AS split_key
FROM ({EVENTS_SQL})
"""

APPEND_SEED_RATINGS_SQL = f"""
{SEED_TABLE_SQL}
UNION ALL
SELECT user_id, item_id, rating FROM ({EVENTS_SQL}) WHERE user_id = 0
"""

APPEND_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, ts % 10 AS split_key FROM ratings
UNION ALL
SELECT user_id, item_id, rating, ts_ms AS ts, ts_ms AS split_key FROM ({EVENTS_SQL}) WHERE user_id <> 0
"""

CANDIDATES_AFTER_APPEND_SQL = f"""
SELECT DISTINCT c.item_id FROM ({CATALOG_LINES_SQL}) c
WHERE c.item_id NOT IN (SELECT item_id FROM ({APPEND_SEED_RATINGS_SQL}))
"""

HISTORY_AFTER_APPEND_SQL = f"""
SELECT user_id, item_id, rating FROM ({APPEND_RATINGS_SQL}) WHERE user_id = 7
"""

SPLIT_COUNTS_AFTER_APPEND_SQL = f"""
SELECT (SELECT count(*) FROM ({APPEND_RATINGS_SQL}) WHERE split_key < 6)
       + (SELECT count(*) FROM ({APPEND_SEED_RATINGS_SQL})) AS n_train,
       (SELECT count(*) FROM ({APPEND_RATINGS_SQL}) WHERE split_key IN (6, 7)) AS n_validation,
       (SELECT count(*) FROM ({APPEND_RATINGS_SQL}) WHERE split_key >= 8) AS n_test
"""

RECOMMEND_AFTER_APPEND_SQL = f"""
WITH s AS (
  SELECT CAST(0 AS INTEGER) AS user_id, CAST(c.item_id AS INTEGER) AS item_id,
         list_dot_product(u.features, f.features) AS score
  FROM ({CANDIDATES_AFTER_APPEND_SQL}) c JOIN item_factors f ON f.id = c.item_id
  JOIN user_factors u ON u.id = 0
), t AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank FROM s
)
SELECT t.user_id, t.rank, t.item_id, l.title, l.year, l.poster, l.plot, t.score
FROM t JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(t.item_id AS VARCHAR)
WHERE t.rank <= 50
"""
