"""The cleaned catalogue and merged exports, against plain Python and SQL over the same tables."""

from __future__ import annotations

import os
import unicodedata
import uuid
from collections import Counter, defaultdict

import pytest

from cinelytics.plans import cleaning, export_merge
from cinelytics.sources import tables
from cinelytics.sources.versions import read_latest, write_version
from tests.compare import assert_matches_sql, spark_rows

LABELS = ("actor", "director", "genre", "language")


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def tidy(text, person=False):
    if text is None:
        return None
    if person and "[" not in text:
        text = text.replace("]", "")
    spaces = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
    text = "".join(" " if c in spaces else c for c in unicodedata.normalize("NFC", text))
    return " ".join(part for part in text.split(" ") if part) or None


def cleaned_by_hand(films):
    rows = [r.asDict() for r in films.collect()]
    for r in rows:
        for c in ("title", *LABELS):
            r[c] = tidy(r[c], c in ("actor", "director"))
    for c in LABELS:
        used = defaultdict(Counter)
        for r in rows:
            if r[c] is not None:
                used[r[c].casefold()][r[c]] += 1
        best = {k: min(v, key=lambda s: (-v[s], s)) for k, v in used.items()}
        for r in rows:
            r[c] = r[c] and best[r[c].casefold()]
    groups = defaultdict(list)
    for r in rows:
        key = (r["title"] and r["title"].casefold(), *(r[c] for c in tables.FILM_COLUMNS[2:]))
        groups[key].append(r)
    firsts = {k: min(g, key=lambda r: r["film_id"]) for k, g in groups.items()}
    kept = {(*(firsts[k][c] for c in tables.FILM_COLUMNS), len(g)) for k, g in groups.items()}
    return kept, {(r["film_id"], firsts[k]["film_id"]) for k, g in groups.items() for r in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_catalogue_equals_plain_python(spark, data_root, scratch, folder):
    films = tables.films(spark, os.path.join(data_root, folder))
    out, listings = fresh(scratch, "clean"), fresh(scratch, "listings")
    result = cleaning.clean_catalogue(films, out, listings)
    kept, mapped = cleaned_by_hand(films)
    assert {tuple(r) for r in result.collect()} == kept
    assert {tuple(r) for r in read_latest(spark, listings).collect()} == mapped
    again = cleaning.clean_catalogue(result, out, listings)
    assert spark_rows(again.drop("listings")) == spark_rows(result.drop("listings"))


def test_case_composition_and_spacing_do_not_separate_films(spark, scratch):
    # Made-up listings of one film, and one whose name keeps its brackets.
    rows = [(2, "Straße", 2000, None, 1, 2, "Zoë Rao]", "A", "Drama", "Hindi"),
            (1, " STRASSE ", 2000, None, 1, 2, "Zoë  Rao", "A", "DRAMA", "Hindi"),
            (3, "strasse", 2000, None, 1, 2, "zoë rao", "a", "Drama", "hindi "),
            (4, "", 2000, None, 1, 2, "[Zoë Rao]", " ", "Drama", None)]
    films = spark.createDataFrame(rows, tables.FILM_SCHEMA)
    result = cleaning.clean_catalogue(films, fresh(scratch, "clean"), fresh(scratch, "listings"))
    assert sorted(map(tuple, result.collect())) == [
        (1, "STRASSE", 2000, None, 1, 2, "Zoë Rao", "A", "Drama", "Hindi", 3),
        (4, None, 2000, None, 1, 2, "[Zoë Rao]", None, "Drama", None, 1)]


def test_an_empty_catalogue_is_cleaned_to_an_empty_one(spark, scratch):
    films = spark.createDataFrame([], tables.FILM_SCHEMA)
    assert cleaning.clean_catalogue(films, fresh(scratch, "clean"), fresh(scratch, "listings")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_exports_equal_sql_and_merging_again_adds_nothing(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    films, lines = tables.films(spark, base), tables.film_lines(spark, base)
    catalogue, added = fresh(scratch, "catalogue"), fresh(scratch, "added")
    write_version(films, catalogue)
    new = export_merge.merge_export_films(spark, lines, catalogue, added)
    assert_matches_sql(new, base, export_merge.MERGE_EXPORT_FILMS_SQL)
    merged = read_latest(spark, catalogue)
    assert merged.count() == films.count() + new.count() == merged.select("film_id").distinct().count()
    assert films.exceptAll(merged.select(*films.columns)).isEmpty()
    assert export_merge.merge_export_films(spark, lines, catalogue, added).isEmpty()
    assert spark_rows(read_latest(spark, catalogue)) == spark_rows(merged)


def test_the_last_line_of_a_new_film_is_added_once(spark, scratch):
    # Made-up export lines.
    lines = spark.createDataFrame([
        ("a.csv", 1, "New,2020,5.0,10,1,X,,Drama,Hindi"), ("b.csv", 1, "New,2020,6.0,20,1,X,,Drama,Hindi"),
        ("a.csv", 9, "New,2020,7.0,30,1,X,,Drama,Hindi"), ("a.csv", 2, "Old,,1.0,1,1,X,Y,,Hindi"),
        ("a.csv", 3, "broken")], "file_name string, line_no bigint, value string")
    films = spark.createDataFrame([(7, "Old", None, None, 5, 5, "X", "Y", None, "Hindi")], tables.FILM_SCHEMA)
    found = export_merge.films_to_add(lines, films).select("film_id", "file_name", "line_no", "reviews", "director")
    assert [tuple(r) for r in found.collect()] == [(8, "b.csv", 1, 20, None)]
    empty = spark.createDataFrame([], tables.FILM_SCHEMA)
    assert sorted(r[0] for r in export_merge.films_to_add(lines, empty).select("film_id").collect()) == [1, 2]
