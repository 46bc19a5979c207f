"""A seven-film catalogue worked out by hand: ties, truncation, a repeated title,
and a rating exactly equal to the mean (8.0).  The films are made up for the test."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from cinelytics.operators import counts, lookup, means, status, winners
from cinelytics.sources.tables import FILM_SCHEMA

ROWS = [
    (1, "Twin", 2001, "9.0", 500, 10, "Ana", "Dee", "Drama", "Hindi"),
    (2, "Twin", 2002, "7.0", 300, 11, "Bo", "Eli", "Drama", "Tamil"),
    (3, "Zed", 2001, "8.1", 500, 20, "Ana", "Fay", "Action", "Bengali"),
    (4, "#Tag", 2001, "8.2", 100, 21, "Bo", "Fay", "Comedy", "Tamil"),
    (5, "42", 2002, "8.0", 200, 21, "Cy", "Gus", "Action", "Hindi"),
    (6, "Echo", 2002, "6.7", 200, 23, "Di", "Gus", "Action", "Hindi"),
    (7, "Solo", 2003, "9.0", 366, 5, "Ed", "Hal", "Drama", "Marathi"),
]


def make_films(spark, rows):
    data = [(r[0], r[1], r[2], None if r[3] is None else Decimal(r[3]), *r[4:]) for r in rows]
    return spark.createDataFrame(data, FILM_SCHEMA)


@pytest.fixture(scope="module")
def films(spark):
    return make_films(spark, ROWS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_share_is_unrounded(films):
    got = {r.year: (r.films, r.pct) for r in counts.films_per_year_share(films).collect()}
    assert got[2003] == (1, pytest.approx(100 / 7))
    assert got[2001] == (3, pytest.approx(300 / 7))


def test_counts_and_sort_order(films):
    ordered = counts.sort_by_key_desc(counts.actor_film_counts(films), "actor").collect()
    assert [(r.actor, r.films) for r in ordered] == [("Ed", 1), ("Di", 1), ("Cy", 1), ("Bo", 2), ("Ana", 2)]
    pairs = counts.sort_by_key_desc(counts.year_language_counts(films), "year", "language").collect()
    assert [(r.year, r.language) for r in pairs][:3] == [(2003, "Marathi"), (2002, "Tamil"), (2002, "Hindi")]


def test_truncated_and_rounded_means(films):
    assert rows(means.genre_avg_popularity(films), "genre", "avg_popularity") == [
        ("Action", 21), ("Comedy", 21), ("Drama", 8)]
    assert rows(means.avg_views_per_year(films), "year", "avg_reviews") == [
        (2001, 366), (2002, 233), (2003, 366)]
    assert rows(means.director_avg_rating(films), "director", "avg_rating") == [
        ("Dee", 9.0), ("Eli", 7.0), ("Fay", 8.2), ("Gus", 7.4), ("Hal", 9.0)]


def test_yearly_winners_break_ties_by_greatest_label(films):
    assert rows(winners.most_watched_film_per_year(films), "year", "reviews", "title") == [
        (2001, 500, "Zed"), (2002, 300, "Twin"), (2003, 366, "Solo")]
    assert rows(winners.top_genre_per_year(films), "year", "films", "genre") == [
        (2001, 1, "Drama"), (2002, 2, "Action"), (2003, 1, "Drama")]
    assert rows(winners.most_watched_language_per_year(films), "year", "language") == [
        (2001, "Hindi"), (2002, "Tamil"), (2003, "Marathi")]


def test_headlines(films):
    def one(df):
        return tuple(df.collect()[0])
    assert one(winners.top_actor(films)) == ("Bo", 2)
    assert one(winners.top_director(films)) == ("Gus", 2)
    assert one(winners.most_popular_genre(films)) == ("Comedy", 21)
    assert one(winners.most_made_genre(films)) == ("Drama", 3)
    assert one(winners.most_successful_director(films)) == ("Hal", 9.0)
    assert one(winners.most_watched_film(films)) == (2001, 500, "Zed")
    assert one(winners.least_watched_yearly_winner(films)) == (2002, 300, "Twin")
    assert one(winners.best_year(films)) == (2003, 366)
    assert one(winners.worst_year(films)) == (2002, 233)


def test_hit_flop_counts_through_the_title_join(films):
    got = rows(status.hit_flop_by_language(films), "language", "status", "films")
    assert got == [("Bengali", "HIT", 1), ("Hindi", "FLOP", 2), ("Hindi", "HIT", 2),
                   ("Marathi", "HIT", 1), ("Tamil", "FLOP", 1), ("Tamil", "HIT", 2)]
    assert sum(r[2] for r in got) == 9


def test_hit_flop_counts_every_pair_of_a_title_without_a_join(spark):
    # title, rating, language: a title without ratings, one without languages, nulls, an empty text, equal rows.
    given = [("A", "9.0", "Hindi"), ("A", "9.0", "Hindi"), ("A", "1.0", None), ("A", None, "Tamil"), ("A", "2.0", ""),
             ("B", None, "Hindi"), ("C", "9.0", None), (None, "9.0", "Hindi"), ("", "1.0", "Tamil"), ("a", "9.0", "Hindi")]
    films = make_films(spark, [(i, title, 2000, rating, 1, 1, "a", "d", "g", language)
                               for i, (title, rating, language) in enumerate(given)])
    mean = sum(float(r) for _, r, _ in given if r) / sum(r is not None for _, r, _ in given)
    pairs = Counter((language, "HIT" if float(rating) >= mean else "FLOP") for title, _, language in given
                    for other, rating, _ in given if language is not None and title is not None and title == other and rating)
    got = status.hit_flop_by_language(films)
    assert {(r.language, r.status): r.films for r in got.collect()} == pairs
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert status.hit_flop_by_language(films.limit(0)).count() == 0


def test_rating_equal_to_mean_is_a_hit(films):
    labels = {r.film_id: r.status for r in status.film_status(films).collect()}
    assert labels[5] == "HIT"
    once = rows(status.hit_flop_by_language_once(films), "language", "status", "films")
    assert sum(r[2] for r in once) == 7


def test_three_equal_ratings_are_all_hits(spark):
    films = make_films(spark, [(i, f"T{i}", 2000, "7.9", 1, 1, "a", "d", "g", "l") for i in range(3)])
    assert {r.status for r in status.film_status(films).collect()} == {"HIT"}


def test_lookup_is_exact(films):
    assert rows(lookup.find_films(films, 2002, "Hindi", "Action"), "title") == [("42",), ("Echo",)]
    assert lookup.find_films(films, 2002, "hindi", "Action").count() == 0
    miss = lookup.find_films_or_message(films, 2002, "hindi", "Action").orderBy("position").collect()
    assert [(r.position, r.title) for r in miss] == [(1, "Oops !"), (2, "No films found")]
    hit = lookup.find_films_or_message(films, 2002, "Hindi", "Action").orderBy("position").collect()
    assert [(r.position, r.title) for r in hit] == [(1, "42"), (2, "Echo")]


def test_director_counts_compare_as_numbers(spark):
    base = [(i, f"t{i}", 2000, "5.0", 1, 1, "a", "Nine", "g", "l") for i in range(9)]
    base += [(100 + i, f"u{i}", 2000, "5.0", 1, 1, "a", "Ten", "g", "l") for i in range(10)]
    films = make_films(spark, base)
    assert tuple(winners.top_director(films).collect()[0]) == ("Ten", 10)
    assert winners.top_director(films, compare_as_text=True).collect()[0].director == "Nine"


def test_large_review_sums_do_not_wrap(spark):
    films = make_films(spark, [(1, "a", 2000, "5.0", 2_000_000_000, 1, "a", "d", "g", "l"),
                               (2, "b", 2000, "5.0", 2_000_000_000, 1, "a", "d", "g", "l")])
    assert means.avg_views_per_year(films).collect()[0].avg_reviews == 2_000_000_000


def test_lowest_mean_tie_goes_to_later_year(spark):
    films = make_films(spark, [(1, "a", 2000, "5.0", 10, 1, "a", "d", "g", "l"),
                               (2, "b", 2001, "5.0", 10, 1, "a", "d", "g", "l"),
                               (3, "c", 2002, "5.0", 99, 1, "a", "d", "g", "l")])
    assert winners.worst_year(films).collect()[0].year == 2001
    assert winners.least_watched_yearly_winner(films).collect()[0].year == 2001


def test_empty_catalogue_gives_no_rows(spark):
    films = make_films(spark, [])
    assert counts.films_per_year_share(films).count() == 0
    assert winners.top_actor(films).count() == 0
    assert counts.total_films(films).collect()[0].total == 0
    assert means.mean_rating(films).collect()[0].mean_rating is None


def test_null_title_loses_yearly_tie(spark):
    films = make_films(spark, [(1, None, 2000, "5.0", 10, 1, "a", "d", "g", "l"),
                               (2, "A", 2000, "5.0", 10, 1, "a", "d", "g", "l")])
    assert winners.most_watched_film_per_year(films).collect()[0].title == "A"


def test_half_up_rounding_of_exact_halves(spark):
    films = make_films(spark, [(1, "a", 2000, "8.1", 1, 1, "a", "d", "g", "l"),
                               (2, "b", 2000, "8.2", 1, 1, "a", "d", "g", "l")])
    assert means.director_avg_rating(films).collect()[0].avg_rating == 8.2
