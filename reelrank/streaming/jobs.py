"""Structured Streaming jobs: rating files, the live rating feed and recommendation requests.

Every job takes a streaming DataFrame (any source: files landing in a
folder, a message bus), an output folder and a checkpoint folder, and is
exactly once across stops and restarts:

- the file sink records each committed micro-batch in its own log, and the
  checkpoint records what the source has consumed, so a restarted query
  neither skips nor repeats input;
- answers written with ``foreachBatch`` go to a folder named by the batch
  id and replace it, so a batch replayed after a failure overwrites its own
  earlier partial output instead of adding to it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import appends, scoring, trending
from reelrank.plans.storage import stored, write_table
from reelrank.sources import metadata as meta
from reelrank.sources import text

PARSED, QUARANTINED = "parsed", "quarantined"
ON_TIME, LATE = "on_time", "late"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state on disk, without a running count of its rows: that would look up every key before each write."""
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    spark.conf.set(COUNT_ROWS_KEY, "false")


def _start(df: DataFrame, out: str, checkpoint: str, partition_by: list[str], available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_rating_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse rating lines as they arrive into ``out/status=parsed`` and ``out/status=quarantined``.

    ``lines`` carries ``line_id, source_file, line_no, line``. Each line is
    parsed once, in the micro-batch that brings it; parsing is stateless,
    so the job keeps no state beyond the source offsets.
    """
    parsed = text.parse_rating_lines(lines)
    rows = parsed.select(
        *text.LINE_COLUMNS,
        "user_id",
        "item_id",
        "rating",
        "ts",
        F.when(F.col("valid"), F.col("ts") % 10).cast("bigint").alias("split_key"),
        F.when(F.col("valid"), F.lit(PARSED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )
    return _start(rows, out, checkpoint, ["status"], available_now)


def parsed_ratings(stored: DataFrame) -> DataFrame:
    """The ratings part of ``ingest_rating_stream`` output."""
    return stored.where(F.col("status") == PARSED).select(
        "line_id", "user_id", "item_id", "rating", "ts", "split_key"
    )


def quarantined_lines(stored: DataFrame) -> DataFrame:
    """The quarantine part of ``ingest_rating_stream`` output, lines unchanged."""
    return stored.where(F.col("status") == QUARANTINED).select(*text.LINE_COLUMNS)


def apply_event_stream(
    events: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Route each rating event once into ``out/target=seed`` or ``out/target=ratings``.

    An event counts once however late it or its redelivery comes, so there is
    no watermark and the state holds every ``event_id`` ever seen. That is
    one long for each event, hashed over the shuffle partitions and kept in
    RocksDB on the executors' disks and in the checkpoint, not in memory.
    """
    _keep_state_in_rocksdb(events.sparkSession)
    firsts = events.dropDuplicates(["event_id"])
    routed = firsts.select(
        *appends.EVENT_COLUMNS,
        F.when(F.col("user_id") == 0, F.lit(appends.SEED)).otherwise(F.lit(appends.RATINGS)).alias("target"),
        F.col("ts_ms").cast("bigint").alias("split_key"),
    )
    return _start(routed, out, checkpoint, ["target"], available_now)


def trending_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the most rated items of every seven days in ``out/trending``, a new list for each day.

    An event counts once, on the UTC day of its own time. One received more
    than a day after that is late: it counts nowhere and is set aside (see ``late_events``).
    Each micro-batch writes its counts by day and item to a folder named by its id and then
    rewrites only the lists of the weeks that it touches, so a replayed
    batch changes nothing.
    """
    spark = events.sparkSession
    _keep_state_in_rocksdb(spark)
    delay = F.unix_micros("received_at") - F.col("ts_ms") * 1000
    arrival = F.when(delay > trending.DAY_MICROS, LATE).otherwise(ON_TIME)
    # The first delivery of an event is on time if any is, so one row of each kind settles it in any order.
    firsts = events.withColumn("arrival", arrival).dropDuplicates(["event_id", "arrival"])

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = write_table(batch, f"{out}/events/batch={batch_id}", partition_by=["arrival"])
        daily = write_table(trending.daily_counts(rows.where(F.col("arrival") == ON_TIME)), f"{out}/daily/batch={batch_id}")
        touched = daily.select("day").distinct()
        if touched.isEmpty():
            return
        low, high = daily.agg(F.min("day"), F.max("day")).first()
        near = spark.read.parquet(f"{out}/daily").where(F.col("day").between(low - timedelta(6), high + timedelta(6)))
        lists = trending.weekly_lists(near).join(F.broadcast(trending.weeks_of(touched).distinct()), "window_start", "left_semi")
        writer = lists.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("window_start").parquet(f"{out}/trending")

    writer = firsts.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def late_events(spark: SparkSession, out: str) -> DataFrame:
    """The events that ``trending_stream`` set aside, one row each."""
    events = spark.read.parquet(f"{out}/events")
    on_time = events.where(F.col("arrival") == ON_TIME).select("event_id")
    return events.where(F.col("arrival") == LATE).join(on_time, "event_id", "left_anti").drop("arrival", "batch")


def session_stream(events: DataFrame, out: str, checkpoint: str, gap: str = "30 minutes", available_now: bool = True) -> StreamingQuery:
    """Write each user's sessions to ``out``: ratings in one go, each at most ``gap`` after the one before.

    An event counts once, at its own time; one received more than a day after
    that is late and belongs to no session. Ratings that are no number count, but
    not in the mean. A session is written once no event can extend it without
    being late, so it never changes afterwards. Open sessions are kept in the
    checkpoint, also across restarts, and the state grows with the events of
    the last two days, not with the feed.
    """
    _keep_state_in_rocksdb(events.sparkSession)
    # Events arrive in the order of ``received_at``, so one that is on time is never behind the watermark.
    delay = F.unix_micros("received_at") - F.col("ts_ms") * 1000
    on_time = events.where(delay <= trending.DAY_MICROS).withColumn("at", F.timestamp_millis("ts_ms")).withWatermark("at", "1 day")
    firsts = on_time.dropDuplicatesWithinWatermark(["event_id"])
    sessions = firsts.groupBy("user_id", F.session_window("at", gap).alias("session")).agg(
        F.max("at").alias("last_at"), F.count(F.lit(1)).alias("n_ratings"), F.avg(F.when(~F.isnan("rating"), F.col("rating"))).alias("mean_rating")
    )
    sessions = sessions.select("user_id", F.col("session.start").alias("started_at"), "last_at", "n_ratings", "mean_rating")
    return _start(sessions, out, checkpoint, [], available_now)


def serve_request_stream(
    requests: DataFrame,
    user_factors: DataFrame,
    candidate_items: DataFrame,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each arriving request with its user's enriched top k.

    ``candidate_items`` (``item_id, features``) is shipped to the executors
    once when the job starts and reused by every micro-batch. Each batch
    scores only the distinct users it brings and tags the answers with their
    requests; a user asking twice gets the same rows under each request.
    Answers go to ``out/batch=<id>``, replaced when a batch is replayed.
    """
    blocks = scoring.item_blocks(candidate_items)
    lookup = stored(lookup, "metadata-lookup")

    def answer(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.select(F.col("user_id").cast("bigint").alias("id")).distinct()
        users = user_factors.join(wanted, "id", "left_semi")
        ranked = scoring.top_k_with_blocks(users, blocks, k)
        enriched = meta.enrich(ranked, lookup)
        tagged = batch.select("request_id", "user_id").join(enriched, "user_id", "inner")
        cols = ["request_id", "user_id", "rank", "item_id", "title", "year", "poster", "plot", "score"]
        tagged.select(*cols).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
