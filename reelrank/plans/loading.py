"""Jobs that load delivered text and documents into typed tables.

Each function takes the session and a folder of stored tables and returns a
DataFrame. Jobs that persist results also take an output folder (``out``);
when none is given they write below the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import split_label
from reelrank.operators.splits import positive_ratings, seed_table
from reelrank.plans.storage import job_folder, leaves_only_output, stored, write_table
from reelrank.sources import metadata as meta
from reelrank.sources import tables, text


def scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of rating lines; the job fails on the first malformed line."""
    return text.scan_rating_lines(tables.rating_lines(spark, folder))


def scan_seed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The seed table: the seed user's positive personal ratings."""
    return seed_table(tables.personal_ratings(spark, folder))


def load_ratings_checked(spark: SparkSession, folder: str) -> DataFrame:
    """The seed table, failing when no positive rating remains."""
    seed = scan_seed_ratings(spark, folder)
    if seed.isEmpty():
        raise ValueError("no positive personal rating to load")
    return seed


def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, item_id, name`` per catalog line; fails on a line without an id and a name."""
    return text.scan_catalog_lines(tables.movie_lines(spark, folder))


def dedup_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the catalog, one row per item id with the last line's name, and return it.

    Every line must parse (as in ``scan_catalog``); the table at ``out`` is
    replaced, not appended to.
    """
    parsed = text.scan_catalog_lines(tables.movie_lines(spark, folder))
    catalog = text.catalog_last_wins(parsed).select("item_id", "name")
    return write_table(catalog, out or job_folder(spark, "catalog", folder))


def ingest_rating_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse rating lines into ``out/ratings`` and ``out/quarantine``; return the ratings.

    Every line lands in exactly one of the two tables; both are replaced on a rerun.
    """
    out = out or job_folder(spark, "rating_ingest", folder)
    rows, _ = ingest_split(tables.rating_lines(spark, folder), out)
    return rows


def ingest_split(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write ``out/ratings`` and ``out/quarantine`` from rating lines; return readers of both.

    Each output is one scan and projection of the lines (parsing is a
    handful of generated string expressions), so no intermediate copy of
    the input is kept.
    """
    rows, quarantine = text.ingest_rating_lines(lines)
    return write_table(rows, f"{out}/ratings"), write_table(quarantine, f"{out}/quarantine")


def rating_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rating lines that do not parse, unchanged with their file and line number."""
    return text.ingest_rating_lines(tables.rating_lines(spark, folder))[1]


def catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered catalog lines without an integer id or a name field, unchanged."""
    return text.ingest_catalog_lines(tables.movie_lines(spark, folder))[1]


def build_split_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse rating lines and store them partitioned by split label, with a quarantine.

    Stored under ``out/ratings/split=<label>``, so later reads of one split
    prune the other partitions; a rerun replaces both tables.
    """
    out = out or job_folder(spark, "split_tables", folder)
    parsed = text.parse_rating_lines(tables.rating_lines(spark, folder))
    valid = parsed.where("valid").select(
        "line_id", "user_id", "item_id", "rating", "ts", (F.col("ts") % 10).cast("bigint").alias("split_key")
    ).withColumn("split", split_label("split_key"))
    quarantine = parsed.where(~F.col("valid")).select(*text.LINE_COLUMNS)
    write_table(quarantine, f"{out}/quarantine")
    stored = write_table(valid, f"{out}/ratings", partition_by=["split"])
    return stored.select("line_id", "user_id", "item_id", "rating", "ts", "split_key", "split")


def ingest_catalog_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the catalog (last valid line per id) and a quarantine of invalid lines; return the catalog."""
    out = out or job_folder(spark, "catalog_ingest", folder)
    catalog, quarantine = text.ingest_catalog_lines(tables.movie_lines(spark, folder))
    write_table(quarantine, f"{out}/quarantine")
    return write_table(catalog, f"{out}/catalog")


def load_text_files(spark: SparkSession, delivered: str, out: str | None = None) -> DataFrame:
    """Load delivered ``::`` text files into stored tables and report on each file.

    ``delivered`` has the folders ``ratings``, ``seed`` and ``catalog``, laid
    out as ``text.delivered_rows`` says. ``out`` gets the tables ``ratings``
    (with split key), ``seed`` (positive ratings only) and ``catalog`` (the
    last delivered line of an item wins), each with a quarantine of the lines
    that don't parse. Returns ``source_file, n_lines, n_rejected, n_stored``.
    """
    out = out or job_folder(spark, "text_files", delivered)

    def load(kind: str, ingest: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> DataFrame:
        delivered_rows = stored(text.delivered_rows(spark, f"{delivered}/{kind}"), f"{kind}-lines")
        rows, quarantine = ingest(text.numbered_lines(delivered_rows))
        tables_of = {"n_stored": write_table(rows, f"{out}/{kind}"), "n_rejected": write_table(quarantine, f"{out}/{kind}_quarantine")}
        report = delivered_rows.groupBy("delivery", "source_file").agg(F.count(F.lit(1)).alias("n_lines"))
        for name, table in tables_of.items():
            counts = table.groupBy(text.delivery_of("line_id").alias("delivery")).agg(F.count(F.lit(1)).alias(name))
            report = report.join(counts, "delivery", "left")
        return report.select("source_file", "n_lines", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_rejected", "n_stored")))

    loaded = [load("ratings", text.ingest_rating_lines), load("seed", _ingest_seed_lines), load("catalog", text.ingest_catalog_lines)]
    return reduce(DataFrame.union, loaded)


def _ingest_seed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positive seed ratings and the lines that don't parse; a rating of NaN parses but isn't positive."""
    readable = F.regexp_replace("line", r"^([^:]*::[^:]*::)[ \t\r]*NaN(?=[ \t\r]*::)", "$1-1")
    rows, quarantine = text.ingest_rating_lines(lines.withColumn("line", readable))
    return positive_ratings(rows), lines.join(quarantine.select("line_id"), "line_id", "left_semi").select(*text.LINE_COLUMNS)


def valid_metadata(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write kept records and rejected documents of the raw metadata; return the rejected ones."""
    out = out or job_folder(spark, "metadata_check", folder)
    scanned = write_table(meta.scan_metadata(tables.meta_json(spark, folder)), f"{out}/scanned")
    write_table(meta.kept_records(scanned), f"{out}/records")
    return write_table(meta.rejected_documents(scanned), f"{out}/rejected")


def metadata_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw metadata documents that fit the record rule, parsed: ``pos, id, raw, metadata``."""
    return meta.kept_records(meta.scan_metadata(tables.meta_json(spark, folder)))


def metadata_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw metadata documents to the lookup table, with kept and rejected tables beside it."""
    out = out or job_folder(spark, "metadata_refresh", folder)
    scanned = write_table(meta.scan_metadata(tables.meta_json(spark, folder)), f"{out}/scanned")
    records = write_table(meta.kept_records(scanned), f"{out}/records")
    write_table(meta.rejected_documents(scanned), f"{out}/rejected")
    return write_table(meta.metadata_lookup(records), f"{out}/lookup")


@leaves_only_output
def load_metadata_files(spark: SparkSession, delivered: str, out: str | None = None) -> DataFrame:
    """Load delivered metadata files into the lookup table, each id's first record by delivery and place in the file.

    ``delivered`` is laid out as ``metadata.read_metadata_files`` says. ``out``
    gets ``lookup``, which is also returned, ``rejected`` with unfit records by file and
    place, and ``rejected_files`` with the files that aren't valid JSON, unchanged.
    """
    out = out or job_folder(spark, "metadata_files", delivered)
    found = stored(meta.read_metadata_files(spark, delivered), "metadata-children")
    place = ("delivery", "source_file", "child_no")
    write_table(found.where("child_no IS NULL").select("delivery", "source_file", "doc"), f"{out}/rejected_files")
    scanned = stored(meta.scan_metadata(found.where("child_no IS NOT NULL").select(F.struct(*place).alias("pos"), "doc")), "scanned-metadata")
    write_table(meta.rejected_documents(scanned).select("pos.*", "doc"), f"{out}/rejected")
    lookup = meta.metadata_lookup(meta.kept_records(scanned).where("id IS NOT NULL"))
    lookup = lookup.select("id", F.col("pos.delivery").alias("file_no"), "pos.child_no", "title", "year", "poster", "plot")
    return write_table(lookup, f"{out}/lookup")


def metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """First stored metadata record per id: ``id, pos, title, year, poster, plot``."""
    return meta.metadata_lookup(tables.movie_meta(spark, folder))


def metadata_for_item(spark: SparkSession, folder: str, item: int | None = None) -> DataFrame:
    """The metadata an integer item id maps to (matched on its plain decimal text), or no row."""
    if item is None:
        item = int(tables.item_factors(spark, folder).agg(F.min("id")).first()[0])
    lookup = meta.metadata_lookup(tables.movie_meta(spark, folder).where(F.col("id") == F.lit(str(int(item)))))
    return lookup.select(F.lit(int(item)).cast("int").alias("item_id"), "title", "year", "poster", "plot")


# Reference SQL (DuckDB dialect). Lines are split on every '::'; a field is
# trimmed of space, tab and carriage return before it is read as a number.
_BLANKS = "' ' || chr(9) || chr(13)"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

RATING_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, source_file, line_no, line, string_split(line, '::') AS p FROM rating_lines
), t AS (
  SELECT *, trim(p[1], {_BLANKS}) AS a, trim(p[2], {_BLANKS}) AS b,
            trim(p[3], {_BLANKS}) AS c, trim(p[4], {_BLANKS}) AS d
  FROM f
), v AS (
  SELECT *, coalesce(len(p) >= 4
        AND regexp_full_match(a, {_INT}) AND TRY_CAST(a AS INTEGER) IS NOT NULL
        AND regexp_full_match(b, {_INT}) AND TRY_CAST(b AS INTEGER) IS NOT NULL
        AND regexp_full_match(c, {_DEC}) AND TRY_CAST(c AS DOUBLE) IS NOT NULL
        AND regexp_full_match(d, {_INT}) AND TRY_CAST(d AS BIGINT) IS NOT NULL, false) AS valid
  FROM t
)
SELECT line_id, source_file, line_no, line, valid,
       CASE WHEN valid THEN CAST(a AS INTEGER) END AS user_id,
       CASE WHEN valid THEN CAST(b AS INTEGER) END AS item_id,
       CASE WHEN valid THEN CAST(c AS DOUBLE) END AS rating,
       CASE WHEN valid THEN CAST(d AS BIGINT) END AS ts
FROM v
"""

INGEST_RATING_FILES_SQL = f"""
SELECT line_id, user_id, item_id, rating, ts, ts % 10 AS split_key
FROM ({RATING_LINES_SQL}) WHERE valid
"""

BUILD_SPLIT_TABLES_SQL = f"""
SELECT line_id, user_id, item_id, rating, ts, ts % 10 AS split_key,
       CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
FROM ({RATING_LINES_SQL}) WHERE valid
"""

CATALOG_LINES_SQL = f"""
WITH f AS (SELECT line_id, string_split(line, '::') AS p FROM movie_lines)
SELECT line_id, CAST(trim(p[1], {_BLANKS}) AS INTEGER) AS item_id, p[2] AS name
FROM f
WHERE regexp_full_match(trim(p[1], {_BLANKS}), {_INT})
  AND TRY_CAST(trim(p[1], {_BLANKS}) AS INTEGER) IS NOT NULL
  AND len(list_filter(p[2:], lambda x: x <> '')) > 0
"""

SCAN_CATALOG_SQL = CATALOG_LINES_SQL

RATING_QUARANTINE_SQL = f"""
SELECT line_id, source_file, line_no, line FROM ({RATING_LINES_SQL}) WHERE NOT valid
"""

CATALOG_QUARANTINE_SQL = f"""
SELECT line_id, source_file, line_no, line FROM movie_lines
WHERE line_id NOT IN (SELECT line_id FROM ({CATALOG_LINES_SQL}))
"""

INGEST_CATALOG_FILES_SQL = f"""
SELECT item_id, arg_max(name, line_id) AS name, max(line_id) AS line_id
FROM ({CATALOG_LINES_SQL}) GROUP BY item_id
"""

DEDUP_CATALOG_SQL = f"""
SELECT item_id, arg_max(name, line_id) AS name FROM ({CATALOG_LINES_SQL}) GROUP BY item_id
"""

METADATA_LOOKUP_SQL = """
SELECT id, pos, metadata.Title AS title, metadata.Year AS year,
       metadata.Poster AS poster, metadata.Plot AS plot
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM movie_meta)
WHERE rn = 1
"""

METADATA_FOR_ITEM_SQL = f"""
SELECT CAST(i.item AS INTEGER) AS item_id, l.title, l.year, l.poster, l.plot
FROM (SELECT min(id) AS item FROM item_factors) i
JOIN ({METADATA_LOOKUP_SQL}) l ON l.id = CAST(i.item AS VARCHAR)
"""
