"""Parsing of delivered ``::`` text: rating files and catalog files.

Lines arrive as rows ``line_id, source_file, line_no, line`` (one row per
line, ``line_id`` unique and following file order). Parsing is a projection of built-in
expressions, so it runs in generated code on every executor with no Python.

Two modes exist for each format:

- *lenient* (``ingest_*``): every line lands either in the parsed table or in
  a quarantine table, unchanged, with its file and line number;
- *strict* (``scan_*``): the job fails on the first malformed line, which is
  how the original service read its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import (
    has_field_after,
    parse_double,
    parse_int,
    parse_long,
    split_key,
    strip_blanks,
)

LINE_COLUMNS = ("line_id", "source_file", "line_no", "line")
#: A line id read from files is the delivery's number followed by this many bits of line number.
DELIVERY_BITS = 36


def numbered_lines(rows: DataFrame) -> DataFrame:
    """Line rows from ``delivered_rows`` that have been stored, numbered from 1 in each file.

    A file may be read in several blocks by different tasks. The rows of one
    block are numbered in a row, so only the blocks' sizes have to be summed.
    """
    file = ["delivery", "source_file"]
    earlier = Window.partitionBy(*file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*file, "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = blocks.select(*file, "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = rows.join(starts, [*file, "block"]).withColumn("line_no", F.col("row") + F.col("shift"))
    return numbered.select((F.shiftleft("delivery", DELIVERY_BITS) + F.col("line_no")).alias("line_id"), "source_file", "line_no", "line")


def delivery_of(line_id: str) -> Column:
    """The number of the delivery that a line id from ``numbered_lines`` belongs to."""
    return F.shiftright(line_id, DELIVERY_BITS)


def delivered_rows(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files below ``path``, each with its block and its place there.

    Every file lies in a folder ``delivery=<number>/source_file=<name>`` of
    its own; later deliveries have larger numbers. Only a line feed ends a line.
    """
    files = spark.read.schema("value string, delivery long, source_file string").option("lineSep", "\n").text(path)
    block = F.col("_metadata.file_block_start").alias("block")
    return files.select("delivery", "source_file", block, F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def fail_on_invalid(parsed: DataFrame, message: str) -> DataFrame:
    """Filter that raises on the first row with ``valid`` false.

    The check is a predicate, so column pruning cannot remove it and even a
    bare ``count()`` evaluates it for every line.
    """
    where = F.concat(F.lit(message), F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
    return parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(where).cast("boolean")))


# ---------------------------------------------------------------- ratings


def _rating_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), "::", -1)

    def field(i: int) -> Column:
        return strip_blanks(F.get(fields, i))

    return lines.select(
        *LINE_COLUMNS,
        F.size(fields).alias("_n"),
        parse_int(field(0)).alias("user_id"),
        parse_int(field(1)).alias("item_id"),
        parse_double(field(2)).alias("rating"),
        parse_long(field(3)).alias("ts"),
    )


def _rating_is_valid() -> Column:
    return (
        (F.col("_n") >= 4)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user::item::rating::ts`` lines, flagging each line as valid or not.

    Fields after the fourth are ignored; each of the first four is stripped
    of spaces, tabs and carriage returns. Returns every input line with
    ``valid BOOLEAN`` and the typed fields (null when invalid).
    """
    parsed = _rating_fields(lines)
    return parsed.select(
        *LINE_COLUMNS,
        "user_id",
        "item_id",
        "rating",
        "ts",
        F.coalesce(_rating_is_valid(), F.lit(False)).alias("valid"),
    )


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed ratings and a quarantine of invalid lines.

    Returns ``(rows, quarantine)``: rows are ``line_id, user_id, item_id,
    rating, ts, split_key``; the quarantine holds ``line_id, source_file,
    line_no, line`` unchanged. Every line lands in exactly one of the two.
    Callers that write both should persist the parsed frame first so each
    line is parsed once.
    """
    parsed = parse_rating_lines(lines)
    rows = parsed.where("valid").select(
        "line_id", "user_id", "item_id", "rating", "ts", split_key("ts").alias("split_key")
    )
    quarantine = parsed.where(~F.col("valid")).select(*LINE_COLUMNS)
    return rows, quarantine


def scan_rating_lines(lines: DataFrame) -> DataFrame:
    """Strict read: one row per line, and the job fails on any malformed line.

    The check is a ``raise_error`` inside the projection, so it runs on the
    executors while the lines stream through; nothing is collected.
    """
    parsed = parse_rating_lines(lines)
    return fail_on_invalid(parsed, "malformed rating line ").select(
        "user_id", "item_id", "rating", "ts", split_key("ts").alias("split_key")
    )


# ---------------------------------------------------------------- catalog


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse ``item::name::genres`` lines as a Java ``split("::")`` would.

    ``item_id`` is field 1 stripped of spaces, tabs and CR and read as a
    base-10 INT; ``name`` is field 2 exactly as written (quotes, case,
    Unicode and surrounding spaces kept, possibly empty). A line is valid
    when both exist. Genres and later fields are ignored.
    """
    fields = F.split(F.col("line"), "::", -1)
    has_name = has_field_after(fields, 0)
    parsed = lines.select(
        *LINE_COLUMNS,
        parse_int(strip_blanks(F.get(fields, 0))).alias("item_id"),
        F.when(has_name, F.get(fields, 1)).alias("name"),
    )
    valid = F.col("item_id").isNotNull() & F.col("name").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def scan_catalog_lines(lines: DataFrame) -> DataFrame:
    """Strict catalog read: ``line_id, item_id, name`` per line; fails on a bad line."""
    parsed = parse_catalog_lines(lines)
    return fail_on_invalid(parsed, "malformed catalog line ").select("line_id", "item_id", "name")


def catalog_last_wins(parsed_valid: DataFrame) -> DataFrame:
    """One row per item id from the line with the largest ``line_id``.

    A hash aggregate with partial aggregation; groups are one item each, so
    no group is large.
    """
    return parsed_valid.groupBy("item_id").agg(
        F.max_by(F.struct("name", "line_id"), "line_id").alias("_last")
    ).select("item_id", F.col("_last.name").alias("name"), F.col("_last.line_id").alias("line_id"))


def ingest_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog table (``item_id, name, line_id``, last line wins) and quarantine."""
    parsed = parse_catalog_lines(lines)
    catalog = catalog_last_wins(parsed.where("valid"))
    quarantine = parsed.where(~F.col("valid")).select(*LINE_COLUMNS)
    return catalog, quarantine


def catalog_items(lines: DataFrame) -> DataFrame:
    """Distinct item ids of the valid catalog lines: the recommendable universe."""
    return parse_catalog_lines(lines).where("valid").select("item_id").distinct()
