"""One function per named query: ``(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the catalogue tables as ``<name>.parquet``.
Each function reads the tables it needs and returns the lazy result of the
matching operator; nothing is collected.  The lookup queries use the form's
most requested lookup, 2024 / Hindi / Drama.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import (activity, approximate, counts, graph, growth, lookup, means, model, openings,
                                  quality, recommend, snapshots, spelling, status, together, winners)
from cinelytics.plans import cleaning, ingest, report
from cinelytics.session import work_path
from cinelytics.sources import export_lines, tables
from cinelytics.sources.versions import read_latest, write_version

LOOKUP_YEAR = 2024
LOOKUP_LANGUAGE = "Hindi"
LOOKUP_GENRE = "Drama"
# Recommendations and star predictions learn from what came before and are judged on the rest.
LEARN_UNTIL = "2025-11-01T00:00:00Z"
# Review counts are forecast from here on.
FORECAST_FROM = "2025-12-01T00:00:00Z"

logger = logging.getLogger(__name__)


def _films(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.films(spark, base_dir)


# Counts ---------------------------------------------------------------------

def total_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.total_films(_films(spark, base_dir))


def films_per_year_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.films_per_year_share(_films(spark, base_dir))


def actor_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.actor_film_counts(_films(spark, base_dir))


def director_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.director_film_counts(_films(spark, base_dir))


def genre_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.genre_film_counts(_films(spark, base_dir))


def year_language_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.year_language_counts(_films(spark, base_dir))


def year_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.year_genre_counts(_films(spark, base_dir))


def year_language_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.year_language_rollup(_films(spark, base_dir))


def genre_language_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.genre_language_matrix(_films(spark, base_dir))


def decade_genre_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.decade_genre_share(_films(spark, base_dir))


def year_over_year_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.year_over_year_films(_films(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.rating_distribution(_films(spark, base_dir))


# Means ----------------------------------------------------------------------

def mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.mean_rating(_films(spark, base_dir))


def genre_avg_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.genre_avg_popularity(_films(spark, base_dir))


def avg_views_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.avg_views_per_year(_films(spark, base_dir))


def director_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.director_avg_rating(_films(spark, base_dir))


def actor_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.actor_avg_rating(_films(spark, base_dir))


def actor_director_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.actor_director_pairs(_films(spark, base_dir))


def director_career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.director_career_span(_films(spark, base_dir))


def language_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.language_summary(_films(spark, base_dir))


def films_above_language_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return means.films_above_language_mean(_films(spark, base_dir))


# Winners and headlines ------------------------------------------------------

def most_watched_film_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_watched_film_per_year(_films(spark, base_dir))


def most_watched_language_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_watched_language_per_year(_films(spark, base_dir))


def top_genre_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.top_genre_per_year(_films(spark, base_dir))


def top_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.top_actor(_films(spark, base_dir))


def top_director(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.top_director(_films(spark, base_dir))


def most_popular_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_popular_genre(_films(spark, base_dir))


def most_made_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_made_genre(_films(spark, base_dir))


def most_successful_director(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_successful_director(_films(spark, base_dir))


def most_watched_film(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.most_watched_film(_films(spark, base_dir))


def least_watched_yearly_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.least_watched_yearly_winner(_films(spark, base_dir))


def best_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.best_year(_films(spark, base_dir))


def worst_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.worst_year(_films(spark, base_dir))


def top_films_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners.top_films_per_language(_films(spark, base_dir))


# Hit and flop ---------------------------------------------------------------

def film_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.film_status(_films(spark, base_dir))


def hit_flop_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.hit_flop_by_language(_films(spark, base_dir))


def hit_flop_by_language_once(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.hit_flop_by_language_once(_films(spark, base_dir))


def repeated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.repeated_titles(_films(spark, base_dir))


# Lookup ---------------------------------------------------------------------

def find_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.find_films(_films(spark, base_dir), LOOKUP_YEAR, LOOKUP_LANGUAGE, LOOKUP_GENRE)


def find_films_or_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.find_films_or_message(_films(spark, base_dir), LOOKUP_YEAR, LOOKUP_LANGUAGE,
                                        LOOKUP_GENRE)


def title_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.title_index(_films(spark, base_dir))


def titles_as_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.titles_as_text(_films(spark, base_dir))


def answer_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.answer_lookup_requests(tables.lookup_requests(spark, base_dir),
                                         _films(spark, base_dir))


def lookup_hit_rate_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.lookup_hit_rate_by_language(tables.lookup_requests(spark, base_dir),
                                              _films(spark, base_dir))


def lookup_outcomes_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.lookup_outcomes_per_day(tables.lookup_requests(spark, base_dir),
                                          _films(spark, base_dir))


def popular_lookup_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.popular_lookup_combos(tables.lookup_requests(spark, base_dir))


def requests_outside_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.requests_outside_menu(tables.lookup_requests(spark, base_dir),
                                        tables.menu_choices(spark, base_dir))


def menu_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.menu_coverage_gaps(_films(spark, base_dir), tables.menu_choices(spark, base_dir))


def user_lookup_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.user_lookup_sessions(tables.lookup_requests(spark, base_dir))


# Catalogue quality ----------------------------------------------------------

def film_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.film_column_profile(_films(spark, base_dir))


def duplicate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_listings(_films(spark, base_dir))


def normalized_title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.normalized_title_counts(_films(spark, base_dir))


# Export lines ---------------------------------------------------------------

def ingest_film_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the full ingest into a fresh folder and return the typed film table it wrote.

    The quarantine table is written beside it, by the same rules.
    """
    out = work_path(spark, "ingest")
    result = ingest.run_ingest(tables.film_lines(spark, base_dir), f"{out}/films",
                               f"{out}/quarantine")
    return spark.read.parquet(result.films_version)


def quarantine_film_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.quarantine_film_lines(tables.film_lines(spark, base_dir))


def file_line_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.file_line_summary(tables.film_lines(spark, base_dir))


def file_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.file_headers(tables.film_lines(spark, base_dir))


def repeated_data_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.repeated_data_lines(tables.film_lines(spark, base_dir))


# Rating snapshots -----------------------------------------------------------

def clean_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.clean_snapshots(tables.rating_snapshots(spark, base_dir))


def late_snapshot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.late_snapshot_counts(tables.rating_snapshots(spark, base_dir))


def reviews_growth_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.reviews_growth_per_film(tables.rating_snapshots(spark, base_dir))


def trending_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.trending_films(tables.rating_snapshots(spark, base_dir),
                                    _films(spark, base_dir))


def snapshot_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_orphans(tables.rating_snapshots(spark, base_dir),
                                      _films(spark, base_dir))


def films_without_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.films_without_snapshot(_films(spark, base_dir),
                                            tables.rating_snapshots(spark, base_dir))


def daily_snapshot_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.daily_snapshot_activity(tables.rating_snapshots(spark, base_dir))


def snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_history(tables.rating_snapshots(spark, base_dir))


def rating_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.rating_change_counts(tables.rating_snapshots(spark, base_dir))


# Approximate ----------------------------------------------------------------

def approx_distinct_actors_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_actors_per_year(_films(spark, base_dir))


def approx_rating_median_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_rating_median_per_genre(_films(spark, base_dir))


def approx_reviews_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_reviews_percentiles(_films(spark, base_dir))


def approx_daily_distinct_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_daily_distinct_films(tables.rating_snapshots(spark, base_dir))


def approx_distinct_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_users_per_day(tables.lookup_requests(spark, base_dir))


def approx_top_lookup_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_top_lookup_combos(tables.lookup_requests(spark, base_dir))


# Report ---------------------------------------------------------------------

def film_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalogue report to a fresh folder and return its lines in reading order."""
    return report.build_report(_films(spark, base_dir), work_path(spark, "report"))


def report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's lines in reading order, without writing them."""
    return report.ordered(report.saved_lines(_films(spark, base_dir)))


def latest_film_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue with the newest observed metrics, without writing anything."""
    return snapshots.latest_film_metrics(_films(spark, base_dir),
                                         tables.rating_snapshots(spark, base_dir))


# Graph, model and recommendations -------------------------------------------

def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.collaboration_components(_films(spark, base_dir))


def actor_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.actor_separation(_films(spark, base_dir))


def predict_missing_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.predict_missing_ratings(_films(spark, base_dir))


def recommend_similar_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.recommend_similar_films(tables.lookup_requests(spark, base_dir),
                                             _films(spark, base_dir))


# Building blocks of the catalogue report ------------------------------------

def project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.project_fields(_films(spark, base_dir))


def attach_global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.attach_global_stats(_films(spark, base_dir))


def filter_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.filter_hits(_films(spark, base_dir))


def filter_flops(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.filter_flops(_films(spark, base_dir))


def film_status_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return status.film_status_union(_films(spark, base_dir))


def sort_by_key_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per actor in the report's order: actor descending."""
    return counts.sort_by_key_desc(counts.actor_film_counts(_films(spark, base_dir)), "actor")


def sort_by_composite_key_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per year and language in the report's order: both keys descending."""
    return counts.sort_by_key_desc(counts.year_language_counts(_films(spark, base_dir)),
                                   "year", "language")


def header_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first line of every export file."""
    return export_lines.header_line(tables.film_lines(spark, base_dir))


def subtract_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line except exact header lines; repeated data lines stay."""
    return export_lines.subtract_header(tables.film_lines(spark, base_dir))


# Openings --------------------------------------------------------------------

def film_metrics_when_opened(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every opened film with the metrics known at that moment."""
    return openings.film_metrics_when_opened(tables.film_opens(spark, base_dir),
                                             tables.rating_snapshots(spark, base_dir))


def lookup_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups answered, followed by an opening and rated, per language and genre."""
    return openings.lookup_funnel(tables.lookup_requests(spark, base_dir), _films(spark, base_dir),
                                  tables.film_opens(spark, base_dir))


def nearest_year_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest year with films for each lookup that found nothing."""
    return openings.nearest_year_answers(tables.lookup_requests(spark, base_dir), _films(spark, base_dir))


def recommend_from_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten new films for every known user, from the films all users opened."""
    return openings.recommend_from_openings(tables.film_opens(spark, base_dir), _films(spark, base_dir),
                                            LEARN_UNTIL)


def films_opened_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The films that most users of a film opened too, ten for each film."""
    return together.films_opened_together(tables.film_opens(spark, base_dir), _films(spark, base_dir))


def score_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of each recommender among the films that users went on to open."""
    return openings.score_recommendations(tables.film_opens(spark, base_dir), _films(spark, base_dir),
                                          tables.lookup_requests(spark, base_dir), LEARN_UNTIL)


def predict_user_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stars expected for later openings; logs the error beside that of the plain mean."""
    opens = tables.film_opens(spark, base_dir)
    predicted = openings.predict_user_stars(opens, _films(spark, base_dir), LEARN_UNTIL).checkpoint()
    logger.info("errors on later stars: %s", openings.star_errors(predicted, opens, LEARN_UNTIL).first())
    return predicted


def repair_failed_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each lookup that found nothing probably meant, and the films found then."""
    return spelling.repair_failed_lookups(tables.lookup_requests(spark, base_dir), _films(spark, base_dir))


def person_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actor and director names that are probably spellings of one name."""
    return spelling.person_name_variants(_films(spark, base_dir))


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one summary of users per day, then answer days, weeks and months from the stored ones."""
    path = work_path(spark, "daily-users")
    write_version(activity.daily_user_summaries(tables.lookup_requests(spark, base_dir),
                                                tables.film_opens(spark, base_dir)), path)
    return activity.active_users(read_latest(spark, path))


def clean_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned catalogue and the map of merged listings to a fresh folder; return the catalogue."""
    out = work_path(spark, "clean-catalogue")
    return cleaning.clean_catalogue(_films(spark, base_dir), f"{out}/films", f"{out}/listings")


def forecast_film_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviews expected at every later observation; logs the error beside that of repeating the last count."""
    observed = tables.rating_snapshots(spark, base_dir)
    forecast = growth.forecast_film_reviews(observed, FORECAST_FROM).checkpoint()
    logger.info("median errors of reviews: %s", growth.forecast_errors(forecast, observed, FORECAST_FROM).first())
    return forecast
