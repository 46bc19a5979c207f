"""Every query that SQL can state exactly agrees with its DuckDB statement.

Run on the sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from cinelytics import jobs
from cinelytics.operators import (counts, graph, lookup, means, openings, quality, recommend,
                                  snapshots, status, winners)
from cinelytics.plans import ingest
from cinelytics.sources import export_lines
from tests.compare import assert_matches_sql

CASES = {
    "total_films": counts.TOTAL_FILMS_SQL,
    "films_per_year_share": counts.FILMS_PER_YEAR_SHARE_SQL,
    "actor_film_counts": counts.ACTOR_FILM_COUNTS_SQL,
    "director_film_counts": counts.DIRECTOR_FILM_COUNTS_SQL,
    "genre_film_counts": counts.GENRE_FILM_COUNTS_SQL,
    "year_language_counts": counts.YEAR_LANGUAGE_COUNTS_SQL,
    "year_genre_counts": counts.YEAR_GENRE_COUNTS_SQL,
    "year_language_rollup": counts.YEAR_LANGUAGE_ROLLUP_SQL,
    "genre_language_matrix": counts.GENRE_LANGUAGE_MATRIX_SQL,
    "decade_genre_share": counts.DECADE_GENRE_SHARE_SQL,
    "year_over_year_films": counts.YEAR_OVER_YEAR_FILMS_SQL,
    "rating_distribution": counts.RATING_DISTRIBUTION_SQL,
    "mean_rating": means.MEAN_RATING_SQL,
    "genre_avg_popularity": means.GENRE_AVG_POPULARITY_SQL,
    "avg_views_per_year": means.AVG_VIEWS_PER_YEAR_SQL,
    "director_avg_rating": means.DIRECTOR_AVG_RATING_SQL,
    "actor_avg_rating": means.ACTOR_AVG_RATING_SQL,
    "actor_director_pairs": means.ACTOR_DIRECTOR_PAIRS_SQL,
    "director_career_span": means.DIRECTOR_CAREER_SPAN_SQL,
    "language_summary": means.LANGUAGE_SUMMARY_SQL,
    "films_above_language_mean": means.FILMS_ABOVE_LANGUAGE_MEAN_SQL,
    "most_watched_film_per_year": winners.MOST_WATCHED_FILM_PER_YEAR_SQL,
    "most_watched_language_per_year": winners.MOST_WATCHED_LANGUAGE_PER_YEAR_SQL,
    "top_genre_per_year": winners.TOP_GENRE_PER_YEAR_SQL,
    "top_actor": winners.TOP_ACTOR_SQL,
    "top_director": winners.TOP_DIRECTOR_SQL,
    "most_popular_genre": winners.MOST_POPULAR_GENRE_SQL,
    "most_made_genre": winners.MOST_MADE_GENRE_SQL,
    "most_successful_director": winners.MOST_SUCCESSFUL_DIRECTOR_SQL,
    "most_watched_film": winners.MOST_WATCHED_FILM_SQL,
    "least_watched_yearly_winner": winners.LEAST_WATCHED_YEARLY_WINNER_SQL,
    "best_year": winners.BEST_YEAR_SQL,
    "worst_year": winners.WORST_YEAR_SQL,
    "top_films_per_language": winners.TOP_FILMS_PER_LANGUAGE_SQL,
    "film_status": status.FILM_STATUS_SQL,
    "hit_flop_by_language": status.HIT_FLOP_BY_LANGUAGE_SQL,
    "hit_flop_by_language_once": status.HIT_FLOP_BY_LANGUAGE_ONCE_SQL,
    "repeated_titles": status.REPEATED_TITLES_SQL,
    "find_films": lookup.find_films_sql(jobs.LOOKUP_YEAR, jobs.LOOKUP_LANGUAGE, jobs.LOOKUP_GENRE),
    "find_films_or_message": lookup.find_films_or_message_sql(
        jobs.LOOKUP_YEAR, jobs.LOOKUP_LANGUAGE, jobs.LOOKUP_GENRE),
    "title_index": lookup.TITLE_INDEX_SQL,
    "titles_as_text": lookup.TITLES_AS_TEXT_SQL,
    "answer_lookup_requests": lookup.ANSWER_LOOKUP_REQUESTS_SQL,
    "lookup_hit_rate_by_language": lookup.LOOKUP_HIT_RATE_BY_LANGUAGE_SQL,
    "lookup_outcomes_per_day": lookup.LOOKUP_OUTCOMES_PER_DAY_SQL,
    "popular_lookup_combos": lookup.POPULAR_LOOKUP_COMBOS_SQL,
    "requests_outside_menu": lookup.REQUESTS_OUTSIDE_MENU_SQL,
    "menu_coverage_gaps": lookup.MENU_COVERAGE_GAPS_SQL,
    "user_lookup_sessions": lookup.USER_LOOKUP_SESSIONS_SQL,
    "film_column_profile": quality.FILM_COLUMN_PROFILE_SQL,
    "duplicate_listings": quality.DUPLICATE_LISTINGS_SQL,
    "file_headers": ingest.FILE_HEADERS_SQL,
    "ingest_film_lines": ingest.INGEST_FILM_LINES_SQL,
    "quarantine_film_lines": ingest.QUARANTINE_FILM_LINES_SQL,
    "file_line_summary": ingest.FILE_LINE_SUMMARY_SQL,
    "repeated_data_lines": ingest.REPEATED_DATA_LINES_SQL,
    "clean_snapshots": snapshots.CLEAN_SNAPSHOTS_SQL,
    "late_snapshot_counts": snapshots.LATE_SNAPSHOT_COUNTS_SQL,
    "reviews_growth_per_film": snapshots.REVIEWS_GROWTH_PER_FILM_SQL,
    "trending_films": snapshots.TRENDING_FILMS_SQL,
    "snapshot_orphans": snapshots.SNAPSHOT_ORPHANS_SQL,
    "films_without_snapshot": snapshots.FILMS_WITHOUT_SNAPSHOT_SQL,
    "daily_snapshot_activity": snapshots.DAILY_SNAPSHOT_ACTIVITY_SQL,
    "rating_change_counts": snapshots.RATING_CHANGE_COUNTS_SQL,
    "latest_film_metrics": snapshots.LATEST_FILM_METRICS_SQL,
    "snapshot_history": snapshots.SNAPSHOT_HISTORY_SQL,
    "collaboration_components": graph.COLLABORATION_COMPONENTS_SQL,
    "actor_separation": graph.ACTOR_SEPARATION_SQL,
    "recommend_similar_films": recommend.RECOMMEND_SIMILAR_FILMS_SQL,
    "film_metrics_when_opened": openings.FILM_METRICS_WHEN_OPENED_SQL,
    "lookup_funnel": openings.LOOKUP_FUNNEL_SQL,
    "nearest_year_answers": openings.NEAREST_YEAR_ANSWERS_SQL,
    "project_fields": counts.PROJECT_FIELDS_SQL,
    "attach_global_stats": status.ATTACH_GLOBAL_STATS_SQL,
    "filter_hits": status.FILTER_HITS_SQL,
    "filter_flops": status.FILTER_FLOPS_SQL,
    "film_status_union": status.FILM_STATUS_UNION_SQL,
    "sort_by_key_desc": counts.ACTOR_FILM_COUNTS_SQL,
    "sort_by_composite_key_desc": counts.YEAR_LANGUAGE_COUNTS_SQL,
    "header_line": export_lines.HEADER_LINE_SQL,
    "subtract_header": export_lines.SUBTRACT_HEADER_SQL,
}


def test_batch_equivalents_of_streams_match_sql(spark, sf_mid, odd_dir):
    from cinelytics.sources import tables
    from cinelytics.streaming.hourly_requests import HOURLY_REQUESTS_SQL, hourly_request_counts
    for base in (sf_mid, odd_dir):
        assert_matches_sql(snapshots.latest_metrics_per_film(tables.rating_snapshots(spark, base)),
                           base, snapshots.LATEST_METRICS_PER_FILM_SQL)
        assert_matches_sql(hourly_request_counts(tables.lookup_requests(spark, base)), base,
                           HOURLY_REQUESTS_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_mid_scale(spark, sf_mid, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf_mid), sf_mid, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd_tables(spark, odd_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])
