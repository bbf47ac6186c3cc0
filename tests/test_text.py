"""Parsing of '::' rating and catalog lines, including odd lines."""

from __future__ import annotations

import pytest

from reelrank.plans import loading
from reelrank.plans.storage import stored
from reelrank.sources import text

LINE_SCHEMA = "line_id bigint, source_file string, line_no bigint, line string"


def lines(spark, values):
    return spark.createDataFrame(
        [(i, "f.dat", i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA
    )


def test_rating_lines_split_into_rows_and_quarantine(spark):
    df = lines(
        spark,
        [
            "1::10::4.5::1000",
            " 2::20::3::-13\r",  # leading space and trailing CR are trimmed
            "3::30::4.0::17::web",  # a fifth field is ignored
            "4::x40::3::1",  # non-numeric item
            "5::50::3",  # too few fields
            "",
            "6::60::NaN::5",  # NaN is not a decimal number
            "7::70::3::99999999999999999999",  # beyond BIGINT
        ],
    )
    rows, quarantine = text.ingest_rating_lines(df)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (0, 1, 10, 4.5, 1000, 0),
        (1, 2, 20, 3.0, -13, -3),
        (2, 3, 30, 4.0, 17, 7),
    ]
    assert sorted(r.line_id for r in quarantine.collect()) == [3, 4, 5, 6, 7]
    assert quarantine.columns == ["line_id", "source_file", "line_no", "line"]


def test_strict_rating_scan_fails_on_a_bad_line(spark):
    good = lines(spark, ["1::10::4.5::1000", "2::20::3::12"])
    assert text.scan_rating_lines(good).count() == 2
    bad = lines(spark, ["1::10::4.5::1000", "2::x::3::12"])
    with pytest.raises(Exception, match="malformed rating line"):
        text.scan_rating_lines(bad).count()


def test_catalog_lines_split_like_java(spark):
    df = lines(
        spark,
        [
            "3::Colon:::X",
            '2::"Open quote::X',
            "7::",  # no name field once trailing empties are dropped
            "8::::Fantasy",  # empty name, still a name field
            " 9 :: Spaced ::Drama",
            "x1::Bad id::Drama",
            "10::Ünïcode, The::Comedy",
        ],
    )
    parsed = {r.line_id: (r.item_id, r.name, r.valid) for r in text.parse_catalog_lines(df).collect()}
    assert parsed[0] == (3, "Colon", True)
    assert parsed[1] == (2, '"Open quote', True)
    assert parsed[2][2] is False
    assert parsed[3] == (8, "", True)
    assert parsed[4] == (9, " Spaced ", True)
    assert parsed[5][2] is False
    assert parsed[6] == (10, "Ünïcode, The", True)


def test_catalog_last_line_wins(spark):
    df = lines(spark, ["1::Old::A", "2::Two::B", "1::New::A"])
    catalog, quarantine = text.ingest_catalog_lines(df)
    assert sorted(tuple(r) for r in catalog.collect()) == [(1, "New", 2), (2, "Two", 1)]
    assert quarantine.count() == 0


def test_delivered_files_keep_their_line_numbers_across_blocks(spark, tmp_path):
    wanted = []
    for delivery, name, n in [(2, "a.dat", 500), (10, "b.dat", 3)]:
        where = tmp_path / f"delivery={delivery}" / f"source_file={name}"
        where.mkdir(parents=True)
        lines = [f"{i}::{'x' * (i % 40)}\r" if i % 7 else "" for i in range(n)]
        (where / "part.txt").write_bytes("".join(line + "\n" for line in lines).encode())
        wanted += [(name, i, line) for i, line in enumerate(lines, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = stored(text.delivered_rows(spark, str(tmp_path)), "delivered-rows")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows.select("block").distinct().count() > 5
    got = text.numbered_lines(rows).orderBy("line_id").collect()
    assert [(r.source_file, r.line_no, r.line) for r in got] == wanted


def test_text_files_load_into_tables_with_a_report(spark, tmp_path):
    files = {
        "ratings/delivery=1/source_file=r.dat": "1::2::3.5::16\nnot a rating\n\n",
        "seed/delivery=1/source_file=s.dat": "0::2::NaN::1\n0::3::4::2\n0::4::-1::3\n0::x::NaN::4\n",
        "catalog/delivery=1/source_file=z.dat": "7::Old::g\n8::Kept::g\n",
        "catalog/delivery=2/source_file=a.dat": "7::New::g\nbad\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "part.txt").write_text(content)
    out = str(tmp_path / "out")
    report = loading.load_text_files(spark, str(tmp_path / "in"), out)
    assert {tuple(r) for r in report.collect()} == {("r.dat", 3, 2, 1), ("s.dat", 4, 1, 1), ("z.dat", 2, 0, 1), ("a.dat", 2, 1, 1)}
    assert {(r.item_id, r.name) for r in spark.read.parquet(f"{out}/catalog").collect()} == {(7, "New"), (8, "Kept")}
    assert [r.line for r in spark.read.parquet(f"{out}/seed_quarantine").collect()] == ["0::x::NaN::4"]
    assert [r.split_key for r in spark.read.parquet(f"{out}/ratings").collect()] == [6]


def test_catalog_scan_fails_on_a_line_without_a_name(spark):
    schema = "line_id bigint, source_file string, line_no bigint, line string"
    lines = spark.createDataFrame([(1, "a.dat", 1, "5::A film::Drama"), (2, "a.dat", 2, "6::")], schema)
    with pytest.raises(Exception, match="malformed catalog line a.dat:2"):
        text.scan_catalog_lines(lines).collect()


def test_checked_load_fails_without_a_positive_rating(spark, tmp_path):
    ratings = spark.createDataFrame([(0, 1, 0.0, 1), (0, 2, -1.0, 1), (0, 3, float("nan"), 1)], "user_id int, item_id int, rating double, ts bigint")
    ratings.write.parquet(str(tmp_path / "personal_ratings.parquet"))
    with pytest.raises(ValueError, match="no positive"):
        loading.load_ratings_checked(spark, str(tmp_path))
