"""Plan shapes: per-key work never funnels through one partition.

A single-partition shuffle in the main plan means every row (or every group) meets in one
task.  Only results whose size is bounded by their definition may do that: a top-k list, one
row per rating value or per year of the span, a one-row total.  Scalar subqueries (one number
each) are exempt.
"""

from __future__ import annotations

import pytest

from cinelytics import jobs

# Results bounded by definition, allowed to finish in one partition.
BOUNDED = {"total_films", "mean_rating", "rating_distribution", "year_over_year_films",
           "popular_lookup_combos", "trending_films", "actor_avg_rating", "top_actor",
           "top_director", "most_popular_genre", "most_made_genre", "most_successful_director",
           "most_watched_film", "least_watched_yearly_winner", "best_year", "worst_year",
           "approx_reviews_percentiles", "attach_global_stats", "sort_by_key_desc",
           "sort_by_composite_key_desc"}

PER_KEY = ["films_per_year_share", "actor_film_counts", "director_film_counts", "genre_film_counts",
           "year_language_counts", "year_genre_counts", "year_language_rollup",
           "genre_language_matrix", "decade_genre_share", "genre_avg_popularity",
           "avg_views_per_year", "director_avg_rating", "actor_director_pairs",
           "director_career_span", "language_summary", "films_above_language_mean",
           "most_watched_film_per_year", "most_watched_language_per_year", "top_genre_per_year",
           "top_films_per_language", "film_status", "hit_flop_by_language",
           "hit_flop_by_language_once", "repeated_titles", "title_index", "titles_as_text",
           "answer_lookup_requests", "lookup_hit_rate_by_language", "lookup_outcomes_per_day",
           "requests_outside_menu", "menu_coverage_gaps", "user_lookup_sessions",
           "film_column_profile", "duplicate_listings", "clean_snapshots", "late_snapshot_counts",
           "reviews_growth_per_film", "snapshot_orphans", "films_without_snapshot",
           "daily_snapshot_activity", "rating_change_counts", "snapshot_history",
           "approx_distinct_actors_per_year", "approx_rating_median_per_genre",
           "approx_daily_distinct_films", "approx_distinct_users_per_day",
           "quarantine_film_lines", "file_line_summary", "file_headers", "repeated_data_lines"]


def main_plan_lines(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if ":" not in line.split("+-")[0]]


@pytest.mark.parametrize("name", PER_KEY)
def test_no_single_partition_shuffle(spark, sf_small, name):
    assert name not in BOUNDED
    lines = main_plan_lines(getattr(jobs, name)(spark, sf_small))
    assert not [line for line in lines if "SinglePartition" in line], "\n".join(lines)


@pytest.mark.parametrize("name", ["films_per_year_share", "rating_distribution"])
def test_totals_reuse_their_aggregate(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final
