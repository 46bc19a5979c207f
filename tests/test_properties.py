"""Properties that hold whatever the data: partitioning never changes a result, and totals agree."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import counts, lookup, means, quality, status, winners
from cinelytics.sources import tables
from tests.compare import spark_rows

OPERATORS = [counts.films_per_year_share, counts.year_language_rollup, means.director_avg_rating,
             means.films_above_language_mean, winners.most_watched_film_per_year,
             winners.top_films_per_language, status.hit_flop_by_language, lookup.title_index,
             quality.duplicate_listings]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_repartitioning_changes_nothing(spark, odd_dir, operator):
    films = tables.films(spark, odd_dir)
    shuffled = films.repartition(11, "film_id").sortWithinPartitions(F.rand(3))
    assert spark_rows(operator(films)) == spark_rows(operator(shuffled.coalesce(3)))


def test_title_join_total_is_sum_over_titles(spark, odd_dir):
    films = tables.films(spark, odd_dir)
    rows = films.select("title", "language", "rating").collect()
    with_language = Counter(r.title for r in rows if r.title is not None and r.language is not None)
    rated = Counter(r.title for r in rows if r.title is not None and r.rating is not None)
    expected = sum(n * rated[t] for t, n in with_language.items())
    assert status.hit_flop_by_language(films).agg(F.sum("films")).first()[0] == expected


def test_rollup_levels_add_up(spark, odd_dir):
    rolled = counts.year_language_rollup(tables.films(spark, odd_dir)).collect()
    pairs = Counter()
    years = {}
    total = None
    for r in rolled:
        if r.level == "pair":
            pairs[r.year] += r.films
        elif r.level == "year":
            years[r.year] = r.films
        else:
            total = r.films
    assert pairs == Counter(years)
    assert sum(years.values()) == total


def test_matrix_rows_add_up(spark, odd_dir):
    for r in counts.genre_language_matrix(tables.films(spark, odd_dir)).collect():
        assert r.total == (r.bengali + r.english + r.hindi + r.kannada + r.malayalam + r.tamil
                           + r.telugu + r.other_languages)
