"""Recommendation and history answers, for one user or a table of users.

Candidates are the catalog items the seed user has not rated positively;
they are scored with latent factors, cut to the top k per user (ties by the
smaller item id) and only then joined to the first metadata record of each
item, so fewer than k rows may remain and ranks keep their gaps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import candidates as cand
from reelrank.operators import export, scoring, splits
from reelrank.plans.loading import CATALOG_LINES_SQL, METADATA_LOOKUP_SQL
from reelrank.plans.splitting import SEED_TABLE_SQL
from reelrank.plans.storage import job_folder, leaves_only_output, stored, write_table
from reelrank.sources import metadata as meta
from reelrank.sources import tables
from reelrank.sources.text import catalog_items

RECOMMEND_COLUMNS = ("user_id", "rank", "item_id", "title", "year", "poster", "plot", "score")
HISTORY_COLUMNS = ("user_id", "item_id", "title", "year", "poster", "plot", "rating")
TOP_K = 50
#: A metadata lookup whose texts take this many bytes at most is sent to every task; a larger one is shuffled.
LOOKUP_BYTES = 64 * 1024 * 1024


def _seed(spark: SparkSession, folder: str) -> DataFrame:
    return splits.seed_table(tables.personal_ratings(spark, folder))


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return meta.metadata_lookup(tables.movie_meta(spark, folder))


def shared_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup for joins against many rows, which stay in place where the lookup is small."""
    lookup = stored(_lookup(spark, folder), "metadata-lookup")
    length = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("title", "year", "poster", "plot"))
    return F.broadcast(lookup) if (lookup.agg(F.sum(length)).first()[0] or 0) <= LOOKUP_BYTES else lookup


def by_item(rows: DataFrame) -> DataFrame:
    """``rows`` stored with each task's items in order, so that metadata joined to them repeats in runs and takes little space."""
    return stored(rows.sortWithinPartitions("item_id"), "rows-by-item")


def candidates(spark: SparkSession, folder: str, excluded: DataFrame | None = None) -> DataFrame:
    """Catalog items minus ``excluded`` (by default the seed user's positively rated items)."""
    if excluded is None:
        excluded = cand.rated_items(_seed(spark, folder))
    return cand.candidate_items(tables.movie_lines(spark, folder), excluded)


def candidate_factors(cands: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``item_id, features`` of the candidates that have item factors."""
    items = item_factors.select(F.col("id").alias("_iid"), "features")
    joined = cands.join(items, cands["item_id"] == items["_iid"], "inner")
    return joined.select(F.col("item_id").cast("int").alias("item_id"), "features")


def enrich_ranked(ranked: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ranked rows to metadata (inner, by the id's decimal text) in the answer's column order."""
    return meta.enrich(ranked, lookup).select(*RECOMMEND_COLUMNS)


# ---------------------------------------------------------------- one user


def rated_items(spark: SparkSession, folder: str) -> DataFrame:
    return cand.rated_items(_seed(spark, folder))


def candidate_items(spark: SparkSession, folder: str) -> DataFrame:
    return candidates(spark, folder)


def candidate_pairs(spark: SparkSession, folder: str, u: int = 7) -> DataFrame:
    return cand.candidate_pairs(candidates(spark, folder), u)


def score_pairs(spark: SparkSession, folder: str, u: int = 7) -> DataFrame:
    """Candidate items of user ``u`` scored with the stored factors."""
    return scoring.score_user(
        u, candidates(spark, folder), tables.user_factors(spark, folder), tables.item_factors(spark, folder)
    )


def top_k(spark: SparkSession, folder: str, u: int = 7, k: int = TOP_K) -> DataFrame:
    """User ``u``'s k best candidates: ``user_id, rank, item_id, score``."""
    return scoring.top_k(score_pairs(spark, folder, u), k)


def recommend(spark: SparkSession, folder: str, u: int = 0, k: int = TOP_K) -> DataFrame:
    """The enriched top k for one user, cut before the metadata join."""
    return enrich_ranked(top_k(spark, folder, u, k), _lookup(spark, folder))


def recommend_exclude_own(spark: SparkSession, folder: str, u: int = 7, k: int = TOP_K) -> DataFrame:
    """As ``recommend``, but excluding the user's own history instead of the seed user's items."""
    history = cand.user_history(tables.ratings(spark, folder), _seed(spark, folder), u)
    cands = candidates(spark, folder, excluded=history)
    scored = scoring.score_user(u, cands, tables.user_factors(spark, folder), tables.item_factors(spark, folder))
    return enrich_ranked(scoring.top_k(scored, k), _lookup(spark, folder))


# ---------------------------------------------------------------- many users


def top_k_for(spark: SparkSession, folder: str, users: DataFrame | None, k: int = TOP_K) -> DataFrame:
    """Top k candidates for every listed user (``users.user_id``) with factors, or every user if None."""
    user_factors = tables.user_factors(spark, folder)
    if users is not None:
        wanted = users.select(F.col("user_id").cast("bigint").alias("id")).distinct()
        user_factors = user_factors.join(wanted, "id", "left_semi")
    items = candidate_factors(candidates(spark, folder), tables.item_factors(spark, folder))
    return scoring.top_k_for_users(user_factors, items, k)


def recommend_users(spark: SparkSession, folder: str, users: DataFrame | None, k: int = TOP_K) -> DataFrame:
    return enrich_ranked(top_k_for(spark, folder, users, k), shared_lookup(spark, folder))


def recommend_for_users(spark: SparkSession, folder: str, users: Iterable[int] | None = None) -> DataFrame:
    """Enriched top 50 for a list of user ids (default: 0, 7 and the ten smallest other factor ids)."""
    if users is None:
        others = (
            tables.user_factors(spark, folder)
            .where(~F.col("id").isin(0, 7))
            .orderBy("id")
            .limit(10)
            .select(F.col("id").cast("int").alias("user_id"))
        )
        wanted = spark.createDataFrame([(0,), (7,)], "user_id int").unionByName(others)
    else:
        wanted = spark.createDataFrame([(int(u),) for u in users], "user_id int")
    return recommend_users(spark, folder, wanted)


@leaves_only_output
def batch_recommend(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nightly job: enriched top 50 for every user in the request table, written as a table."""
    requests = tables.rec_requests(spark, folder).select("user_id")
    return write_table(recommend_users(spark, folder, requests), out or job_folder(spark, "recommendations", folder))


@leaves_only_output
def top_k_all_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 50 candidates for every user with factors, before enrichment, written as a table."""
    return write_table(top_k_for(spark, folder, None), out or job_folder(spark, "top_k", folder))


@leaves_only_output
def export_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One JSON array of recommendation records per requesting user, written to a folder.

    The enriched rows are stored once (``out/rows``), and so are the per-user arrays
    (``out/arrays``, at most k records each), which are also written as one document
    per line (``out/documents``, gzip files) and returned. Scoring runs only once,
    and users' rows are brought together before they get their texts.
    """
    requests = tables.rec_requests(spark, folder).select("user_id")
    path = out or job_folder(spark, "recommendations_json", folder)
    ranked, lookup = by_item(top_k_for(spark, folder, requests)), shared_lookup(spark, folder)
    write_table(enrich_ranked(ranked, lookup), f"{path}/rows")
    together = ranked.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    arrays = write_table(export.ranked_arrays(enrich_ranked(together, lookup), requests), f"{path}/arrays", compression="zstd")
    export.write_documents(arrays, f"{path}/documents", compression="gzip")
    return arrays


@leaves_only_output
def top_k_all_users_exclude_own(spark: SparkSession, folder: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """Top k for every user with factors, excluding each user's own history instead of the seed user's items.

    A user's history is the seed table for user 0 and the ratings table for
    everyone else. Only the distinct history items that are in the catalog
    matter, so each user's exclusion list is bounded by the catalog size
    (even for a user with a tenth of all ratings): pairs are deduplicated
    first (a shuffle on the pair, which no user can skew) and then gathered
    per user. The scoring tasks leave those items out before keeping the
    top k, so no excluded pair is ever emitted.
    """
    catalog = cand.candidate_items(tables.movie_lines(spark, folder), spark.createDataFrame([], "item_id int"))
    items = candidate_factors(catalog, tables.item_factors(spark, folder))
    rated = tables.ratings(spark, folder).where(F.col("user_id") != 0).select("user_id", "item_id")
    history = rated.unionByName(_seed(spark, folder).select("user_id", "item_id")).distinct()
    history = history.join(catalog, "item_id", "left_semi")
    excluded = history.groupBy("user_id").agg(F.collect_list("item_id").alias("exclude"))
    users = tables.user_factors(spark, folder).join(
        excluded.select(F.col("user_id").cast("bigint").alias("id"), "exclude"), "id", "left"
    )
    ranked = scoring.top_k_in_turn(users, items, k)
    return write_table(ranked, out or job_folder(spark, "top_k_own", folder))


def diverse_recommend(
    spark: SparkSession, folder: str, k: int = TOP_K, limit: float = 0.99, out: str | None = None
) -> DataFrame:
    """Each user's k best candidates without near-identical ones, written as a table.

    An item is passed over when its factors' cosine with those of a better one in the list is above ``limit``.
    """
    items = candidate_factors(candidates(spark, folder), tables.item_factors(spark, folder))
    found = scoring.diverse_top_k(tables.user_factors(spark, folder), items, k, limit)
    return write_table(found, out or job_folder(spark, "diverse", folder))


def similar_items(spark: SparkSession, folder: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """The k catalog items most like each catalog item by the model's factors, written as a table."""
    catalog = catalog_items(tables.movie_lines(spark, folder))
    found = scoring.similar_items(candidate_factors(catalog, tables.item_factors(spark, folder)), k)
    return write_table(found, out or job_folder(spark, "similar_items", folder))


# ---------------------------------------------------------------- histories


@leaves_only_output
def enrich_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rating joined to its item's first metadata record, written as a table."""
    rows = meta.enrich(by_item(tables.ratings(spark, folder)), shared_lookup(spark, folder))
    enriched = rows.select("user_id", "item_id", "rating", "ts", "title", "year", "poster", "plot")
    return write_table(enriched, out or job_folder(spark, "enriched_ratings", folder))


def user_history(spark: SparkSession, folder: str, u: int = 7) -> DataFrame:
    return cand.user_history(tables.ratings(spark, folder), _seed(spark, folder), u)


def enriched_history(spark: SparkSession, folder: str, u: int = 7) -> DataFrame:
    return meta.enrich(user_history(spark, folder, u), _lookup(spark, folder)).select(*HISTORY_COLUMNS)


def histories_for(spark: SparkSession, folder: str, users: DataFrame) -> DataFrame:
    rows = cand.histories(tables.ratings(spark, folder), _seed(spark, folder), users)
    return meta.enrich(by_item(rows), shared_lookup(spark, folder)).select(*HISTORY_COLUMNS)


@leaves_only_output
def history_for_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Enriched history of every user who sent a request, written as a table."""
    requests = tables.rec_requests(spark, folder).select("user_id")
    return write_table(histories_for(spark, folder, requests), out or job_folder(spark, "histories", folder))


@leaves_only_output
def export_history_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every requesting user's enriched history as JSON arrays of a thousand records, page by page.

    The pages are stored once (``out/pages``), written as one document
    per line (``out/documents``, gzip files) and returned: ``user_id, page, n, json``.
    """
    requests = tables.rec_requests(spark, folder).select("user_id")
    path = out or job_folder(spark, "histories_json", folder)
    rows = cand.histories(tables.ratings(spark, folder), _seed(spark, folder), requests)
    pages = export.history_pages(rows, requests, lookup=shared_lookup(spark, folder))
    pages = write_table(pages, f"{path}/pages", compression="zstd")
    export.write_pages(pages, f"{path}/documents", compression="gzip")
    return pages


# Reference SQL (DuckDB dialect) for the recommendation and history answers.
# Candidates are catalog ids minus the seed user's positively rated items;
# pairs are scored with the 8-value dot product and ranked by score, then id.

RATED_ITEMS_SQL = f"SELECT DISTINCT item_id FROM ({SEED_TABLE_SQL})"

CANDIDATE_ITEMS_SQL = f"""
SELECT DISTINCT c.item_id FROM ({CATALOG_LINES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({RATED_ITEMS_SQL}) r WHERE r.item_id = c.item_id)
"""

CANDIDATE_PAIRS_SQL = f"SELECT CAST(7 AS INTEGER) AS user_id, item_id FROM ({CANDIDATE_ITEMS_SQL})"


def _scores_sql(users: str) -> str:
    return f"""
SELECT CAST(u.id AS INTEGER) AS user_id, CAST(c.item_id AS INTEGER) AS item_id,
       list_dot_product(u.features, f.features) AS score
FROM ({users}) u
CROSS JOIN ({CANDIDATE_ITEMS_SQL}) c
JOIN item_factors f ON f.id = c.item_id
"""


def _top_sql(users: str, k: int = 50) -> str:
    return f"""
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk
  FROM ({_scores_sql(users)})
) WHERE rk <= {k}
"""


def _enriched_sql(users: str) -> str:
    return f"""
SELECT t.user_id, t.rank, t.item_id, l.title, l.year, l.poster, l.plot, t.score
FROM ({_top_sql(users)}) t JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(t.item_id AS VARCHAR)
"""


SCORE_PAIRS_SQL = _scores_sql("SELECT * FROM user_factors WHERE id = 7")
TOP_K_SQL = _top_sql("SELECT * FROM user_factors WHERE id = 7")
RECOMMEND_SQL = _enriched_sql("SELECT * FROM user_factors WHERE id = 0")
REQUESTING_USERS = "SELECT * FROM user_factors WHERE id IN (SELECT user_id FROM rec_requests)"
BATCH_RECOMMEND_SQL = _enriched_sql(REQUESTING_USERS)
RECOMMEND_FOR_USERS_SQL = _enriched_sql(
    "SELECT * FROM user_factors WHERE id IN (0, 7) OR id IN "
    "(SELECT id FROM user_factors WHERE id NOT IN (0, 7) ORDER BY id LIMIT 10)"
)
TOP_K_ALL_USERS_SQL = _top_sql("SELECT * FROM user_factors")

RECOMMEND_EXCLUDE_OWN_SQL = f"""
WITH c AS (
  SELECT DISTINCT item_id FROM ({CATALOG_LINES_SQL}) x
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = 7 AND r.item_id = x.item_id)
), s AS (
  SELECT CAST(7 AS INTEGER) AS user_id, CAST(c.item_id AS INTEGER) AS item_id,
         list_dot_product(u.features, f.features) AS score
  FROM c JOIN item_factors f ON f.id = c.item_id JOIN user_factors u ON u.id = 7
), t AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank FROM s
)
SELECT t.user_id, t.rank, t.item_id, l.title, l.year, l.poster, l.plot, t.score
FROM t JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(t.item_id AS VARCHAR)
WHERE t.rank <= 50
"""

TOP_K_ALL_USERS_EXCLUDE_OWN_SQL = f"""
WITH c AS (SELECT DISTINCT item_id FROM ({CATALOG_LINES_SQL})),
h AS (
  SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id <> 0
  UNION
  SELECT DISTINCT user_id, item_id FROM ({SEED_TABLE_SQL})
),
s AS (
  SELECT CAST(u.id AS INTEGER) AS user_id, CAST(c.item_id AS INTEGER) AS item_id,
         list_dot_product(u.features, f.features) AS score
  FROM user_factors u CROSS JOIN c JOIN item_factors f ON f.id = c.item_id
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.user_id = u.id AND h.item_id = c.item_id)
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk FROM s
) WHERE rk <= 50
"""

SIMILAR_ITEMS_SQL = f"""
WITH vectors AS (
  SELECT item_id, f, sqrt(list_dot_product(f, f)) AS length
  FROM (SELECT CAST(id AS INTEGER) AS item_id, CAST(features AS DOUBLE[]) AS f FROM item_factors)
  WHERE item_id IN (SELECT item_id FROM ({CATALOG_LINES_SQL})) AND list_dot_product(f, f) > 0
), pairs AS (
  SELECT a.item_id, b.item_id AS similar_id,
         round(list_dot_product(a.f, b.f) / (a.length * b.length), 12) AS similarity
  FROM vectors a JOIN vectors b ON a.item_id <> b.item_id
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, similarity
FROM pairs WINDOW w AS (PARTITION BY item_id ORDER BY similarity DESC, similar_id)
QUALIFY row_number() OVER w <= 50
"""

ENRICH_RATINGS_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.ts, l.title, l.year, l.poster, l.plot
FROM ratings r JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(r.item_id AS VARCHAR)
"""

USER_HISTORY_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE user_id = 7"

ENRICHED_HISTORY_SQL = f"""
SELECT h.user_id, h.item_id, l.title, l.year, l.poster, l.plot, h.rating
FROM ({USER_HISTORY_SQL}) h JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(h.item_id AS VARCHAR)
"""

HISTORY_FOR_REQUESTS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM rec_requests),
h AS (
  SELECT r.user_id, r.item_id, r.rating FROM ratings r
  WHERE r.user_id <> 0 AND r.user_id IN (SELECT user_id FROM u)
  UNION ALL
  SELECT s.user_id, s.item_id, s.rating FROM ({SEED_TABLE_SQL}) s
  WHERE 0 IN (SELECT user_id FROM u)
)
SELECT h.user_id, h.item_id, l.title, l.year, l.poster, l.plot, h.rating
FROM h JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(h.item_id AS VARCHAR)
"""
