"""Movie metadata: JSON documents to typed records, and the first-record lookup.

A metadata record is ``pos, id, raw, metadata`` where ``raw`` holds
``id, name, year INT, genre ARRAY<STRING>`` and ``metadata`` twenty string
fields. Documents are parsed one per row with ``try_parse_json`` into a
VARIANT, so a truncated or mistyped document only affects itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import id_text

# The twenty metadata fields of a record, in their declared order.
METADATA_FIELDS = (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Metascore",
    "imdbRating", "imdbVotes", "imdbID", "Type", "Response",
)

RAW_TYPE = "struct<id:string,name:string,year:int,genre:array<string>>"
METADATA_TYPE = "struct<" + ",".join(f"`{f}`:string" for f in METADATA_FIELDS) + ">"


def _present(v: Column, path: str) -> Column:
    """True when ``path`` exists in the document; a JSON null counts as present."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def _string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def read_json_lines(spark, path: str) -> DataFrame:
    """Metadata delivered as JSON Lines files: ``pos, doc``, one row per line.

    Lines are split across tasks like any text file; ``pos`` increases with
    the position of a line within its file split and with the order of the
    splits, so "first record wins" follows delivery order.
    """
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("pos"), F.col("value").alias("doc"))


def read_json_array(spark, path: str) -> DataFrame:
    """Metadata delivered as JSON files whose root is an array of records, or one record: ``pos, doc``.

    Spark reads a file as a stream of its elements, so its size does not
    matter, but one file is one task: large deliveries are better split
    into several files or sent as JSON Lines. ``doc`` is a record's
    ``id``, ``raw`` and ``metadata`` as JSON text, where a missing field stays
    missing and a null stays null. Where the root is an object of records, use
    ``read_metadata_files``. ``pos`` follows the order in a file. A
    file that is not valid JSON fails the read; none of it is skipped.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    records = reader.schema("id variant, raw variant, metadata variant").json(path)
    return records.select(F.monotonically_increasing_id().alias("pos"), F.to_json(F.struct("id", "raw", "metadata")).alias("doc"))


#: What JSON allows between values.
_SPACE = re.compile(r"[ \t\n\r]*")


def _refused(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def children(document: str) -> list[str] | None:
    """The elements of a JSON array or the member values of a JSON object, as written; null if it isn't valid JSON.

    A document with any other root has itself as its only child.
    """
    decoder = json.JSONDecoder(parse_constant=_refused)

    def after_space(at: int) -> int:
        return _SPACE.match(document, at).end()

    at, found = after_space(0), []
    try:
        root, end = decoder.raw_decode(document, at)
        if after_space(end) != len(document):
            return None
        if not isinstance(root, (list, dict)):
            return [document[at:end]]
        while root and document[at] not in "]}":
            at = after_space(at + 1)
            if isinstance(root, dict):
                # A member's name and the colon after it.
                at = after_space(after_space(decoder.raw_decode(document, at)[1]) + 1)
            end = decoder.raw_decode(document, at)[1]
            found.append(document[at:end])
            at = after_space(end)
        return found
    except (ValueError, RecursionError):
        return None


def read_metadata_files(spark, path: str) -> DataFrame:
    """Metadata delivered as JSON files whose root is an array or an object of records.

    Files lie in folders ``delivery=<number>`` below ``path``. Gives
    ``delivery, source_file, child_no, doc``: each element or member value as it is
    written, numbered from 0; member names mean nothing. A file that isn't valid JSON
    is one row with its whole text and no ``child_no``. A file is read by one task
    and must fit in its memory.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("delivery").cast("bigint").alias("delivery"), F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("doc")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for delivery, name, text in zip(*(column.to_pylist() for column in batch.columns)):
                docs = children(text)
                numbers = [None] if docs is None else range(len(docs))
                docs = [text] if docs is None else docs
                yield pa.record_batch({
                    "delivery": pa.array([delivery] * len(docs), pa.int64()), "source_file": pa.array([name] * len(docs), pa.string()),
                    "child_no": pa.array(numbers, pa.int64()), "doc": pa.array(docs, pa.string()),
                })

    return files.mapInArrow(split, "delivery long, source_file string, child_no long, doc string")


def scan_metadata(docs: DataFrame) -> DataFrame:
    """Apply the record rule to ``pos, doc`` rows.

    A document is kept when it parses as JSON, every scalar field of the
    record is present (``id``, ``raw.id``, ``raw.name``, ``raw.year`` and all
    twenty ``metadata`` fields) and ``raw.year`` reads as an INT (a numeric
    string such as ``"1999"`` does, ``"bad"`` and null do not). A field that
    is an explicit JSON null stays null. ``raw.genre`` may be missing or null
    and then becomes an empty list; when present it must be a list of text.

    Returns every input row with ``kept BOOLEAN`` and the typed ``id, raw,
    metadata`` columns (null when not kept).
    """
    v = F.try_parse_json(F.col("doc"))
    year = F.try_variant_get(v, "$.raw.year", "int")
    genre = F.try_variant_get(v, "$.raw.genre", "array<string>")
    genre_ok = ~_present(v, "$.raw.genre") | genre.isNotNull() | _is_json_null(v, "$.raw.genre")

    required = ["$.id", "$.raw.id", "$.raw.name"] + [f"$.metadata.{f}" for f in METADATA_FIELDS]
    kept = v.isNotNull() & year.isNotNull() & genre_ok
    for path in required:
        kept = kept & _present(v, path)
    kept = F.coalesce(kept, F.lit(False))

    raw = F.struct(
        _string(v, "$.raw.id").alias("id"),
        _string(v, "$.raw.name").alias("name"),
        year.alias("year"),
        F.coalesce(genre, F.array().cast("array<string>")).alias("genre"),
    )
    metadata = F.struct(*[_string(v, f"$.metadata.{f}").alias(f) for f in METADATA_FIELDS])
    return docs.select(
        "pos",
        "doc",
        kept.alias("kept"),
        F.when(kept, _string(v, "$.id")).alias("id"),
        F.when(kept, raw).alias("raw"),
        F.when(kept, metadata).alias("metadata"),
    )


def _is_json_null(v: Column, path: str) -> Column:
    """True when ``path`` holds an explicit JSON null."""
    node = F.try_variant_get(v, path, "variant")
    return F.coalesce(F.schema_of_variant(node) == F.lit("VOID"), F.lit(False))


def kept_records(scanned: DataFrame) -> DataFrame:
    """Records that fit the schema: ``pos, id, raw, metadata``."""
    return scanned.where("kept").select("pos", "id", "raw", "metadata")


def rejected_documents(scanned: DataFrame) -> DataFrame:
    """Documents that do not fit: ``pos, doc`` unchanged."""
    return scanned.where(~F.col("kept")).select("pos", "doc")


def metadata_lookup(records: DataFrame) -> DataFrame:
    """First record per id (smallest ``pos``): ``id, pos, title, year, poster, plot``.

    Ids compare byte for byte. A hash aggregate keyed on ``id``; each group
    holds the few records of one id, and the partial aggregate runs before the
    shuffle.
    """
    first = records.groupBy("id").agg(
        F.min_by(
            F.struct(
                F.col("pos"),
                F.col("metadata.Title").alias("title"),
                F.col("metadata.Year").alias("year"),
                F.col("metadata.Poster").alias("poster"),
                F.col("metadata.Plot").alias("plot"),
            ),
            F.col("pos"),
        ).alias("_first")
    )
    return first.select("id", "_first.pos", "_first.title", "_first.year", "_first.poster", "_first.plot")


def enrich(rows: DataFrame, lookup: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Inner-join rows to their item's first metadata record.

    The join key is the decimal text of the integer item id, so ids written
    with a leading zero or trailing space in the metadata never match. Adds
    ``title, year, poster, plot``; rows without a record are dropped. Store
    the lookup before joining many rows: Spark then knows its size and
    broadcasts it where it is small, and otherwise splits popular items.
    """
    meta = lookup.select(
        F.col("id").alias("_meta_id"), "title", "year", "poster", "plot"
    )
    joined = rows.join(meta, id_text(rows[item_col]) == meta["_meta_id"], "inner")
    return joined.drop("_meta_id")
