"""The metadata document rule and the first-record lookup."""

from __future__ import annotations

import json

import pytest

from reelrank.plans import loading
from reelrank.sources import metadata as meta


def document(**changes):
    """A made-up metadata document with every field present."""
    doc = {
        "id": "1",
        "raw": {"id": "1", "name": "A film", "year": 1999, "genre": ["Drama"]},
        "metadata": {f: f"{f} text" for f in meta.METADATA_FIELDS},
    }
    for path, value in changes.items():
        node = doc
        *parents, last = path.split(".")
        for p in parents:
            node = node[p]
        if value is KeyError:
            del node[last]
        else:
            node[last] = value
    return json.dumps(doc)


def test_rule_keeps_and_rejects(spark):
    docs = [
        (0, document()),
        (1, document(**{"metadata.Plot": None})),  # explicit null is kept
        (2, document(**{"raw.genre": KeyError})),  # missing genre is kept
        (3, document(**{"raw.year": "1999"})),  # numeric text year is kept
        (4, document(**{"metadata.Awards": KeyError})),  # missing field
        (5, document(**{"raw.year": "bad"})),
        (6, document()[:40]),  # truncated
        (7, "42"),  # a bare number
        (8, document(**{"id": "007", "metadata.Title": 'Say "hi" é'})),
    ]
    df = spark.createDataFrame(docs, "pos bigint, doc string")
    scanned = meta.scan_metadata(df)
    kept = {r.pos: r for r in meta.kept_records(scanned).collect()}
    assert sorted(kept) == [0, 1, 2, 3, 8]
    assert kept[1].metadata.Plot is None
    assert kept[2].raw.genre == []
    assert kept[3].raw.year == 1999
    assert kept[8].id == "007" and kept[8].metadata.Title == 'Say "hi" é'
    rejected = meta.rejected_documents(scanned).collect()
    assert sorted(r.pos for r in rejected) == [4, 5, 6, 7]
    assert {r.pos: r.doc for r in rejected}[7] == "42"


def test_first_record_per_id_wins_and_ids_match_as_text(spark):
    records = spark.createDataFrame(
        [
            (2, "5", ("First",)),
            (1, "5", (None,)),
            (3, "05", ("Zero-padded",)),
            (4, "6 ", ("Trailing space",)),
        ],
        "pos bigint, id string, m struct<Title:string>",
    ).selectExpr(
        "pos",
        "id",
        "named_struct('Title', m.Title, 'Year', '2000', 'Poster', 'p', 'Plot', 'x') AS metadata",
    )
    lookup = meta.metadata_lookup(records)
    got = {r.id: (r.pos, r.title) for r in lookup.collect()}
    assert got["5"] == (1, None)  # the first record wins even with a null title
    rows = spark.createDataFrame([(5,), (6,)], "item_id int")
    enriched = meta.enrich(rows, lookup).collect()
    assert [r.item_id for r in enriched] == [5]


def test_json_array_and_lines_round_trip(spark, tmp_path):
    docs = [document(), document(**{"metadata.Awards": KeyError}), document(**{"id": "2"})]
    array_file = tmp_path / "meta.json"
    array_file.write_text("[" + ",".join(docs) + "]", encoding="utf-8")
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    (lines_dir / "part.jsonl").write_text("\n".join(docs) + "\n", encoding="utf-8")

    from_array = meta.read_json_array(spark, str(array_file))
    assert [r.pos for r in from_array.orderBy("pos").collect()] == [0, 1, 2]
    kept = meta.kept_records(meta.scan_metadata(from_array)).orderBy("pos").collect()
    assert [(r.pos, r.id) for r in kept] == [(0, "1"), (2, "2")]

    from_lines = meta.read_json_lines(spark, str(lines_dir)).orderBy("pos").collect()
    assert [json.loads(r.doc)["id"] for r in from_lines] == ["1", "1", "2"]


def test_one_record_and_large_arrays_load_whole_and_broken_files_fail(spark, tmp_path):
    single = tmp_path / "one.json"
    single.write_text(document(), encoding="utf-8")
    assert meta.kept_records(meta.scan_metadata(meta.read_json_array(spark, str(single)))).count() == 1

    # Larger than one VARIANT value may be.
    large = tmp_path / "large.json"
    long_record = document(**{"metadata.Plot": "x" * 100_000})
    large.write_text("[" + ",\n".join([long_record] * 1500) + "]", encoding="utf-8")
    assert meta.read_json_array(spark, str(large)).where("length(doc) > 100000").count() == 1500

    broken = tmp_path / "broken.json"
    broken.write_text("[" + document() + ', {"id": ', encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed|json"):
        meta.read_json_array(spark, str(broken)).collect()


def test_children_are_cut_as_written():
    assert meta.children(' [ {"a": [1, 2]} , "x,]" ,null]\n') == ['{"a": [1, 2]}', '"x,]"', "null"]
    assert meta.children('{"b" : {"c": "}"}, "a":1.50,"b":[]}') == ['{"c": "}"}', "1.50", "[]"]
    assert [meta.children(text) for text in ("[]", "{ }", "7")] == [[], [], ["7"]]
    assert [meta.children(text) for text in ("", "[1", "[1] 2", "[NaN]", '{"a"}', "[" * 100_000)] == [None] * 6


def test_records_load_whatever_the_root_is(spark, tmp_path):
    # Made-up deliveries: one id in several files, records that don't fit and a broken file.
    good, other, unfit = document(), document(**{"id": "2", "metadata.Title": None}), document(**{"raw.year": "bad"})
    files = {
        "delivery=0/a.json": f"[{unfit}, {good}]",
        "delivery=1/b.json": f'{{"9": {document(id="1", **{"metadata.Title": "later"})}, "1": {other},\n "x": 42, "1": {document(id="3")}}}',
        "delivery=1/c.json": '[{"id": ',
        "delivery=2/d.json": good,
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    out = str(tmp_path / "out")
    for _ in range(2):
        found = loading.load_metadata_files(spark, str(tmp_path / "in"), out).collect()
        assert sorted((r.id, r.file_no, r.child_no, r.title) for r in found) == [
            ("1", 0, 1, "Title text"), ("2", 1, 1, None), ("3", 1, 3, "Title text")
        ]
    rejected = {(r.source_file, r.child_no): r.doc for r in spark.read.parquet(f"{out}/rejected").collect()}
    parts = json.loads(good)
    assert rejected == {("a.json", 0): unfit, ("b.json", 2): "42"} | {("d.json", i): json.dumps(v) for i, v in enumerate(parts.values())}
    (broken,) = spark.read.parquet(f"{out}/rejected_files").collect()
    assert (broken.delivery, broken.source_file, broken.doc) == (1, "c.json", files["delivery=1/c.json"])
