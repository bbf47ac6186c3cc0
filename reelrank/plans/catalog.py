"""Jobs about items: what is rated together, what recommendations show, and who rates which genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import candidates as cand
from reelrank.operators import co_rating, splits
from reelrank.plans import recommending
from reelrank.plans.loading import CATALOG_LINES_SQL, INGEST_CATALOG_FILES_SQL, METADATA_LOOKUP_SQL
from reelrank.plans.recommending import RATED_ITEMS_SQL, TOP_K_ALL_USERS_SQL
from reelrank.plans.storage import append_table, job_folder, leaves_only_output, stored, write_table
from reelrank.sources import metadata as meta
from reelrank.sources import tables, text

#: 2 to the power of this many registers a sketch: distinct counts are off by about 1.3 % on average.
SKETCH_SIZE = 13
#: Times from here on are epoch milliseconds, not seconds.
MILLISECONDS = 100_000_000_000


@leaves_only_output
def co_rated_items(spark: SparkSession, folder: str, k: int = recommending.TOP_K, out: str | None = None) -> DataFrame:
    """For each catalog item the k items most significantly rated by the same users, written as a table."""
    ratings = tables.ratings(spark, folder)
    catalog = text.catalog_items(tables.movie_lines(spark, folder))
    found = co_rating.co_rated(ratings.select("user_id", "item_id"), catalog, k)
    return write_table(found, out or job_folder(spark, "co_rated", folder))


def item_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """For each known item, how many users get it recommended and what keeps it out.

    Items come from the catalog, the ratings and the model. The flags say
    whether the seed user rated it, and whether it has factors and metadata.
    """
    catalog = text.catalog_items(tables.movie_lines(spark, folder))
    rated = cand.rated_items(splits.seed_table(tables.personal_ratings(spark, folder)))
    lists = recommending.top_k_for(spark, folder, None).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_lists"))
    ratings = tables.ratings(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    lookup = meta.metadata_lookup(tables.movie_meta(spark, folder)).select(F.col("id").alias("item"), F.lit(True).alias("has_metadata"))

    def known(items: DataFrame, **facts: Column) -> DataFrame:
        return items.select(F.col("item_id").cast("bigint").alias("item_id"), *(value.alias(name) for name, value in facts.items()))

    factors = tables.item_factors(spark, folder).select(F.col("id").alias("item_id"))
    found = known(catalog, in_catalog=F.lit(True))
    for other in (known(factors, has_factors=F.lit(True)), known(ratings, n_ratings=F.col("n_ratings"))):
        found = found.join(other, "item_id", "full")
    for other in (known(rated, seed_rated=F.lit(True)), known(lists, n_lists=F.col("n_lists"))):
        found = found.join(other, "item_id", "left")
    found = found.join(lookup, F.col("item_id").cast("string") == F.col("item"), "left")
    found = found.fillna(False, ["in_catalog", "seed_rated", "has_factors", "has_metadata"]).fillna(0, ["n_ratings", "n_lists"])
    flags = ("in_catalog", "seed_rated", "has_factors", "has_metadata")
    return found.select("item_id", *flags, "n_ratings", "n_lists", F.when(F.col("has_metadata"), F.col("n_lists")).otherwise(0).alias("n_shown"))


# ---------------------------------------------------------------- audiences


def item_genres(lines: DataFrame) -> DataFrame:
    """``item_id, genre``: the distinct genres in each catalog item's last line."""
    parsed = text.parse_catalog_lines(lines).where("valid")
    last = parsed.groupBy("item_id").agg(F.max_by("line", "line_id").alias("line"))
    genres = F.array_distinct(F.split(F.substring_index("line", "::", -1), r"\|", -1))
    return last.select("item_id", F.explode(genres).alias("genre"))


def rating_month(ts: str = "ts") -> Column:
    """First day of the UTC month of a time in epoch seconds or milliseconds."""
    seconds = F.when(F.col(ts) >= MILLISECONDS, F.floor(F.col(ts) / 1000)).otherwise(F.col(ts))
    return F.trunc(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "month")


def audience_summary(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, month, n_ratings, users``, where ``users`` is a sketch of the distinct users.

    Summaries of other ratings can be added to the same table; their sketches merge
    as if all ratings had been counted at once.
    """
    # Stored, so that Spark knows its size and can split popular items where it isn't small.
    rows = ratings.join(stored(genres, "item-genres"), "item_id").groupBy("genre", rating_month().alias("month"))
    return rows.agg(F.count(F.lit(1)).alias("n_ratings"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def add_to_audience(ratings: DataFrame, genres: DataFrame, summary: str) -> None:
    """Append the summary of new ratings to the table at ``summary``; nothing stored is read again."""
    append_table(audience_summary(ratings, genres), summary)


def audience(summaries: DataFrame) -> DataFrame:
    """``genre, month, n_ratings, n_users`` from stored summaries, and each genre's total with a null month."""
    counts = (F.sum("n_ratings").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))
    monthly = summaries.groupBy("genre", "month").agg(*counts)
    total = summaries.groupBy("genre").agg(*counts).withColumn("month", F.lit(None).cast("date"))
    return monthly.unionByName(total)


@leaves_only_output
def genre_audience(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many users rate each genre, by month and overall, about; the summaries are written anew to ``out/summary``.

    ``add_to_audience`` extends them with later ratings, and ``audience`` reads them.
    """
    summary = audience_summary(tables.ratings(spark, folder), item_genres(tables.movie_lines(spark, folder)))
    return audience(write_table(summary, f"{out or job_folder(spark, 'audience', folder)}/summary"))


ITEM_EXPOSURE_SQL = f"""
WITH items AS (
  SELECT item_id FROM ({CATALOG_LINES_SQL}) UNION SELECT item_id FROM ratings UNION SELECT id FROM item_factors
), lists AS (SELECT item_id, count(*) AS n FROM ({TOP_K_ALL_USERS_SQL}) GROUP BY item_id),
counts AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
flags AS (
  SELECT CAST(i.item_id AS BIGINT) AS item_id, i.item_id IN (SELECT item_id FROM ({CATALOG_LINES_SQL})) AS in_catalog,
         i.item_id IN ({RATED_ITEMS_SQL}) AS seed_rated, i.item_id IN (SELECT id FROM item_factors) AS has_factors,
         EXISTS (SELECT 1 FROM ({METADATA_LOOKUP_SQL}) l WHERE l.id = CAST(i.item_id AS VARCHAR)) AS has_metadata,
         coalesce(c.n, 0) AS n_ratings, coalesce(l.n, 0) AS n_lists
  FROM items i LEFT JOIN lists l USING (item_id) LEFT JOIN counts c USING (item_id)
)
SELECT *, CASE WHEN has_metadata THEN n_lists ELSE 0 END AS n_shown FROM flags
"""

#: Exact numbers of users; the job's are estimates.
GENRE_AUDIENCE_SQL = f"""
WITH last AS (
  SELECT c.item_id, m.line FROM ({INGEST_CATALOG_FILES_SQL}) c JOIN movie_lines m USING (line_id)
), genres AS (
  SELECT DISTINCT item_id, unnest(string_split(string_split(line, '::')[-1], '|')) AS genre FROM last
), rows AS (
  SELECT g.genre, r.user_id, CAST(date_trunc('month', DATE '1970-01-01'
         + CAST(floor((CASE WHEN ts >= {MILLISECONDS} THEN floor(ts / 1000) ELSE ts END) / 86400) AS INTEGER)) AS DATE) AS month
  FROM ratings r JOIN genres g USING (item_id)
)
SELECT genre, month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM rows GROUP BY GROUPING SETS ((genre, month), (genre))
"""
