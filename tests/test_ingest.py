"""Parsing raw export lines, the quarantine, and reading raw export files.

The export lines below are made up for the test, including the broken ones.
"""

from __future__ import annotations

import os
import uuid

import pytest

from cinelytics.functions.parsing import HEADER_LINE
from cinelytics.plans import ingest
from cinelytics.sources.versions import read_latest
from cinelytics.sources.export_lines import header_line, scan_text_lines, subtract_header

GOOD = "Twin,2001,9.0,500,10,Ana,Dee,Drama,Hindi"
CASES = [
    (HEADER_LINE, "header"),
    (GOOD, "good"),
    ("42,2002,8,200,21,Cy,Gus,Action,Hindi", "good"),                 # whole rating without .0
    ("Pad, 2004 ,7.5, 12 ,+3,,Gus,Action,Hindi", "good"),            # padded numbers, empty actor
    ("Ten,2001,9.0,500,10,Ana,Dee,Drama,Hindi,extra", "good"),       # a tenth field is ignored
    ("Eight,2001,9.0,500,10,Ana,Dee,Drama", "bad"),                  # eight fields
    ("Nolang,2001,9.0,500,10,Ana,Dee,Drama,", "bad"),                # empty language
    ("Badyear,x,9.0,500,10,Ana,Dee,Drama,Hindi", "bad"),
    ("Halfyear,19.5,9.0,500,10,Ana,Dee,Drama,Hindi", "bad"),
    ("Twodec,2001,8.25,500,10,Ana,Dee,Drama,Hindi", "bad"),
    ("Hundred,2001,100.0,500,10,Ana,Dee,Drama,Hindi", "bad"),
    ("Big,2001,9.0,99999999999999999999,10,Ana,Dee,Drama,Hindi", "bad"),
    ("Wide,3000000000,9.0,5,10,Ana,Dee,Drama,Hindi", "bad"),
    ('"One, Two",2001,9.0,500,10,Ana,Dee,Drama,Hindi', "bad"),       # quoting is not honoured
    # 21,000 shifts later fields one place right; every shifted field still
    # passes its rule, so the line is good and its language reads 'Drama'.
    ("Thousands,2001,9.0,21,000,10,Ana,Dee,Drama,Hindi", "good"),
    ("Noyear,,9.0,500,10,Ana,Dee,Drama,Hindi", "good"),              # a missing number is a null
    ("Norating,2001,,500,10,Ana,Dee,Drama,Hindi", "good"),
    ("Noreviews,2001,9.0,,10,Ana,Dee,Drama,Hindi", "good"),
    ("Nopopularity,2001,9.0,500,,Ana,Dee,Drama,Hindi", "good"),
    ("Blanks,  , ,   , ,Ana,Dee,Drama,Hindi", "good"),               # so is one of spaces only
    ("Tab,\t,9.0,500,10,Ana,Dee,Drama,Hindi", "bad"),                # other white space is no number
    ("", "bad"),
    ("\ufeff" + HEADER_LINE, "bad"),                                 # byte-order mark
    (HEADER_LINE.lower(), "bad"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("exports/a.csv", i + 1, value) for i, (value, _) in enumerate(CASES)]
    rows += [("exports/b.csv", 1, HEADER_LINE), ("exports/b.csv", 2, GOOD), ("exports/b.csv", 3, GOOD)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_each_line_is_classified(lines):
    got = {(r.file_name, r.line_no): r.line_class
           for r in ingest.classify_lines(lines).select("file_name", "line_no", "line_class").collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[("exports/a.csv", i + 1)] == expected, CASES[i][0]


def test_good_rows_are_typed_and_keep_text(lines):
    rows = {r.line_no: r for r in ingest.ingest_film_lines(lines).where("file_name = 'exports/a.csv'").collect()}
    padded = rows[4]
    assert (padded.year, padded.reviews, padded.popularity, padded.actor) == (2004, 12, 3, "")
    assert str(rows[3].rating) == "8.0"
    assert rows[5].language == "Hindi"
    missing = {r.title: (r.year, r.rating is None, r.reviews, r.popularity) for r in rows.values()}
    assert missing["Noyear"] == (None, False, 500, 10)
    assert missing["Norating"] == (2001, True, 500, 10)
    assert missing["Noreviews"] == (2001, False, None, 10)
    assert missing["Nopopularity"] == (2001, False, 500, None)
    assert missing["Blanks"] == (None, True, None, None)
    shifted = next(r for r in rows.values() if r.title == "Thousands")
    assert (shifted.reviews, shifted.popularity, shifted.language) == (21, 0, "Drama")


def test_headers_good_and_bad_partition_the_lines(lines):
    summary = {r.file_name: r for r in ingest.file_line_summary(lines).collect()}
    total = sum(r.lines for r in summary.values())
    assert total == lines.count()
    assert sum(r.good_lines for r in summary.values()) == ingest.ingest_film_lines(lines).count()
    assert sum(r.bad_lines for r in summary.values()) == ingest.quarantine_film_lines(lines).count()
    assert all(r.lines == r.header_lines + r.good_lines + r.bad_lines for r in summary.values())
    assert summary["exports/a.csv"].first_line_is_header
    assert summary["exports/b.csv"].good_lines == 2          # repeated data lines are kept


def test_run_ingest_writes_both_tables(spark, lines, scratch):
    out = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    first = ingest.run_ingest(lines, f"{out}/films", f"{out}/quarantine")
    assert first.header_lines == 2
    assert spark.read.parquet(first.films_version).count() == first.good_lines
    assert spark.read.parquet(first.quarantine_version).count() == first.bad_lines
    again = ingest.run_ingest(lines, f"{out}/films", f"{out}/quarantine")
    assert again.films_version != first.films_version
    assert read_latest(spark, f"{out}/films").count() == again.good_lines
    assert spark.read.parquet(first.films_version).count() == first.good_lines   # kept


def test_scan_text_lines_numbers_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, f"exports-{uuid.uuid4().hex}")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        name = os.path.join(folder, f"catalogue_{f}.csv")
        values = [HEADER_LINE] + [f"Film {f}-{i},{1950 + i % 70},7.{i % 10},{i},{i * 3},A{i % 7},D{i % 5},Drama,Hindi"
                                  for i in range(3000)]
        values.insert(1500, HEADER_LINE)                    # a header repeated mid-file
        values += [values[10], ""]                          # a repeated line and an empty last line
        with open(name, "w", encoding="utf-8") as handle:
            handle.write("\n".join(values) + "\n")
        expected[os.path.basename(name)] = values
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = scan_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.value
    assert set(by_file) == set(expected)
    for name, values in expected.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(values)}


def test_header_rules(spark):
    lines = spark.createDataFrame(
        [("f", 1, HEADER_LINE), ("f", 2, GOOD), ("f", 3, HEADER_LINE), ("f", 4, GOOD), ("g", 1, GOOD)],
        "file_name string, line_no bigint, value string")
    assert subtract_header(lines).count() == 3                        # every header copy goes, repeats stay
    firsts = {r.file_name: r.value for r in header_line(lines).collect()}
    assert firsts == {"f": HEADER_LINE, "g": GOOD}
    headers = {r.file_name: r.is_header for r in ingest.file_headers(lines).collect()}
    assert headers == {"f": True, "g": False}
    assert ingest.repeated_data_lines(lines).collect()[0].copies == 3
