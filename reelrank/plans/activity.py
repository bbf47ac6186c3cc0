"""Jobs over what users do: ratings kept up to date, ratings submitted live, and what came of recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import appends
from reelrank.operators.asof import latest_before
from reelrank.plans import recommending
from reelrank.plans.appending import EVENTS_SQL
from reelrank.plans.recommending import BATCH_RECOMMEND_SQL
from reelrank.plans.storage import append_table, job_folder, leaves_only_output, new_folder, stored, write_table
from reelrank.sources import tables


def latest_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the rating feed into the ratings, one row for each user and item, written as a table.

    The row with the largest ``ts`` counts, of equal ones the larger rating,
    and NaN only where there is no number. ``n_merged`` tells how many rows it
    stands for. The seed user's events are left out; they belong to the seed table.
    """
    events = appends.distinct_events(tables.rating_events(spark, folder)).where("user_id != 0")
    rows = tables.ratings(spark, folder).select(*tables.RATING_COLUMNS).unionByName(
        events.select("user_id", "item_id", "rating", F.col("ts_ms").alias("ts"))
    )
    latest = F.max(F.struct("ts", (~F.isnan("rating")).alias("number"), "rating")).alias("latest")
    merged = rows.groupBy("user_id", "item_id").agg(latest, F.count(F.lit(1)).alias("n_merged"))
    merged = merged.select("user_id", "item_id", "latest.rating", "latest.ts", "n_merged")
    return write_table(merged, out or job_folder(spark, "latest_ratings", folder))


def store_submissions(submissions: DataFrame, out: str | None = None) -> DataFrame:
    """Store ratings as users submit them, dated by the clock at the moment of storing.

    ``submissions`` has ``event_id, user_id, item_id, rating``. The seed
    user's go to the table ``out/seed``, which keeps no time. All others go to ``out/ratings``
    with the current epoch milliseconds as ``ts_ms`` and as the split key, which
    puts them in the test split. Nothing is checked, and earlier rows stay.
    Returns the stored rows with their ``target`` table.
    """
    spark = submissions.sparkSession
    out = out or new_folder(spark, "submitted")
    to_seed = F.col("user_id") == 0
    dated = submissions.select(
        "event_id", "user_id", "item_id", "rating",
        F.when(to_seed, appends.SEED).otherwise(appends.RATINGS).alias("target"),
        F.when(~to_seed, F.unix_millis(F.current_timestamp())).alias("ts_ms"),
    )
    dated = stored(dated, "dated-submissions")
    append_table(dated.where(to_seed).select("event_id", "user_id", "item_id", "rating"), f"{out}/seed")
    append_table(dated.where(~to_seed).select("event_id", "user_id", "item_id", "rating", "ts_ms", F.col("ts_ms").alias("split_key")), f"{out}/ratings")
    return dated


@leaves_only_output
def recommendation_uptake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each request, how many of the listed items its user rated before asking again, written as a table.

    A rating event belongs to its user's latest request at the event's own
    time, however late it arrives. ``best_rank`` is the best-placed item among those rated.
    """
    requests = tables.rec_requests(spark, folder)
    lists = stored(recommending.recommend_users(spark, folder, requests).select("user_id", "item_id", "rank"), "requested-lists")
    marks = requests.select("user_id", F.unix_micros("requested_at").alias("at"), "request_id")
    events = appends.distinct_events(tables.rating_events(spark, folder))
    events = events.select("user_id", "item_id", (F.col("ts_ms") * 1000).alias("at"))
    placed = latest_before(events, marks, "user_id", "request_id").where("request_id IS NOT NULL")

    # One row for each request and item first, so a busy request stays small.
    rated = placed.groupBy("request_id", "user_id", "item_id").agg(F.count(F.lit(1)).alias("n")).join(lists, ["user_id", "item_id"], "left")
    uptake = stored(rated.groupBy("request_id").agg(
        F.sum("n").alias("n_events"), F.count("rank").alias("n_rated_listed"), F.min("rank").alias("best_rank")
    ), "rated-requests")
    lengths = stored(lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_listed")), "list-lengths")
    counts = ("n_listed", "n_events", "n_rated_listed")
    rows = requests.join(uptake, "request_id", "left").join(lengths, "user_id", "left").select(
        "request_id", "user_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in counts), "best_rank"
    )
    return write_table(rows, out or job_folder(spark, "uptake", folder))


LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, n_merged FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_merged,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, isnan(rating), rating DESC) AS place
  FROM (SELECT user_id, item_id, rating, ts FROM ratings
        UNION ALL SELECT user_id, item_id, rating, ts_ms FROM ({EVENTS_SQL}) WHERE user_id <> 0)
) WHERE place = 1
"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH lists AS (SELECT user_id, item_id, rank FROM ({BATCH_RECOMMEND_SQL})),
placed AS (
  SELECT e.event_id, e.user_id, e.item_id,
         (SELECT max_by(q.request_id, (q.requested_at, q.request_id)) FROM rec_requests q
          WHERE q.user_id = e.user_id AND epoch_us(q.requested_at) <= e.ts_ms * 1000) AS request_id
  FROM ({EVENTS_SQL}) e
)
SELECT q.request_id, q.user_id, (SELECT count(*) FROM lists l WHERE l.user_id = q.user_id) AS n_listed,
       count(p.event_id) AS n_events, count(DISTINCT l.item_id) AS n_rated_listed, min(l.rank) AS best_rank
FROM rec_requests q LEFT JOIN placed p ON p.request_id = q.request_id
LEFT JOIN lists l ON l.user_id = p.user_id AND l.item_id = p.item_id
GROUP BY q.request_id, q.user_id
"""
