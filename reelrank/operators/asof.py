"""As-of joins: every event with the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of one key are searched in slices of a day, so that many tasks share a busy key.
SLICE_MICROS = 24 * 3600 * 1_000_000


def latest_before(events: DataFrame, marks: DataFrame, key: str, mark_id: str, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """``events`` with ``mark_id`` of the key's latest mark at or before the event, null where there is none.

    Both sides have ``key`` and ``at`` (microseconds), and ``marks`` has the
    integer ``mark_id``; of marks at the same time the largest id counts. No
    event is compared with more than the marks of its own time slice: the last
    mark of earlier slices is carried to the start of each slice first, over
    one row for each key and slice.
    """
    span = F.floor(F.col("at") / F.lit(slice_micros)).alias("_slice")
    marks = marks.select(key, "at", mark_id)
    rows = events.select("*", F.lit(None).cast(marks.schema[mark_id].dataType).alias(mark_id), F.lit(1).alias("_event"), span)
    starts = marks.select("*", F.lit(0).alias("_event"), span)

    latest = F.max(F.when(F.col("_event") == 0, F.struct("at", mark_id)))
    slices = starts.unionByName(rows.select(starts.columns)).groupBy(key, "_slice").agg(latest.alias("_latest"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_latest", F.last("_latest", ignorenulls=True).over(earlier)).where("_latest IS NOT NULL")
    carried = carried.select(key, "_latest.at", f"_latest.{mark_id}", F.lit(0).alias("_event"), "_slice")

    # Marks come before events of the same time.
    so_far = Window.partitionBy(key, "_slice").orderBy("at", "_event", mark_id).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.unionByName(starts.unionByName(carried), allowMissingColumns=True)
    joined = joined.withColumn(mark_id, F.last(mark_id, ignorenulls=True).over(so_far))
    return joined.where("_event = 1").select(*events.columns, mark_id)
