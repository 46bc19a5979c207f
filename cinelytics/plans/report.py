"""The catalogue report: twelve analyses and nine headlines as ordered text.

Each section is a caption, a column header, a rule, its rows sorted by key
descending, and its headlines.  Every line carries sort columns, and the
report is ordered once at the end by a distributed sort, so no section is
gathered into one task and the written part files are in reading order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.numbers import (exact_sum, half_up_mean_1dp, rating_total, share_pct,
                                          truncated_mean)
from cinelytics.operators import counts, status, winners
from cinelytics.session import ensure_checkpoint_dir
from cinelytics.sources.versions import write_version

ORDER = ["section", "part", "seq", "num_key", "text_key", "text_key2"]
_DESC = {"num_key", "text_key", "text_key2"}

PART_CAPTION, PART_HEADER, PART_RULE, PART_ROW, PART_HEADLINE = range(5)


def _line(df: DataFrame, section: int, part: int, line: Column, seq: int = 0,
          num_key: Column | None = None, text_key: Column | None = None,
          text_key2: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), F.lit(part).alias("part"), F.lit(seq).alias("seq"),
        (num_key if num_key is not None else F.lit(None)).cast("bigint").alias("num_key"),
        (text_key if text_key is not None else F.lit(None)).cast("string").alias("text_key"),
        (text_key2 if text_key2 is not None else F.lit(None)).cast("string").alias("text_key2"),
        line.alias("line"))


def _section(number: int, caption: str, header: str, rows: DataFrame,
             row_line: Column, num_key: Column | None = None, text_key: Column | None = None,
             text_key2: Column | None = None,
             headlines: list[tuple[DataFrame, Column]] | None = None
             ) -> tuple[list[tuple], list[DataFrame]]:
    """A section's fixed lines (caption, header, rule) and its computed parts."""
    fixed = [(number, PART_CAPTION, 0, None, None, None, f"{number}. {caption}"),
             (number, PART_HEADER, 0, None, None, None, header),
             (number, PART_RULE, 0, None, None, None, "-" * max(len(header), 20))]
    parts = [_line(rows, number, PART_ROW, row_line, num_key=num_key, text_key=text_key,
                   text_key2=text_key2)]
    for seq, (frame, text) in enumerate(headlines or []):
        parts.append(_line(frame, number, PART_HEADLINE, text, seq=seq))
    return fixed, parts


def yearly_cube(films: DataFrame) -> DataFrame:
    """One pass over the catalogue feeding every year-keyed section.

    Rows are reduced to one per (year, genre, language) - nulls kept as their
    own groups - with the row count, the review sum and count, and the
    winning (reviews, title) and (reviews, language) structs.  Each year
    section then aggregates this small table instead of scanning the films.
    """
    has_reviews = F.col("reviews").isNotNull()
    return (films.groupBy("year", "genre", "language")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(has_reviews, F.col("reviews").cast("decimal(38,0)"))).alias("review_sum"),
                 F.count("reviews").alias("reviewed"),
                 F.max(F.when(has_reviews, F.struct(F.col("reviews"), F.col("title"))))
                 .alias("top_title"),
                 F.max(F.when(has_reviews & F.col("language").isNotNull(),
                              F.struct(F.col("reviews"), F.col("language"))))
                 .alias("top_language")))


def year_sections(cube: DataFrame) -> dict[str, DataFrame]:
    """The year-keyed analyses, each derived from the yearly cube."""
    col = F.col
    dated = cube.where(col("year").isNotNull())
    per_year = (dated.groupBy("year")
                .agg(F.sum("n").alias("films"), F.sum("review_sum").alias("review_sum"),
                     F.sum("reviewed").alias("reviewed"), F.max("top_title").alias("top_title"),
                     F.max("top_language").alias("top_language")))
    total = dated.select(F.sum("n")).scalar()
    share = per_year.select("year", "films", share_pct(col("films"), total).alias("pct"))
    watched = (per_year.where(col("top_title").isNotNull())
               .select("year", col("top_title.reviews").alias("reviews"),
                       col("top_title.title").alias("title")))
    views = (per_year.where(col("reviewed") > 0)
             .select("year", truncated_mean(col("review_sum"), col("reviewed")).alias("avg_reviews")))
    genres = (dated.where(col("genre").isNotNull()).groupBy("year", "genre")
              .agg(F.sum("n").alias("films")))
    top_genre = (genres.groupBy("year").agg(F.max(F.struct("films", "genre")).alias("w"))
                 .select("year", col("w.films").alias("films"), col("w.genre").alias("genre")))
    languages = (dated.where(col("language").isNotNull()).groupBy("year", "language")
                 .agg(F.sum("n").alias("films")))
    top_language = (per_year.where(col("top_language").isNotNull())
                    .select("year", col("top_language.reviews").alias("reviews"),
                            col("top_language.language").alias("language")))
    return {"films_per_year_share": share, "most_watched_film_per_year": watched,
            "avg_views_per_year": views, "top_genre_per_year": top_genre,
            "year_language_counts": languages, "most_watched_language_per_year": top_language,
            "year_range": cube.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))}


def key_sections(films: DataFrame) -> dict[str, DataFrame]:
    """Genre and director sections, two per key, each pair from one aggregate.

    Films per genre and mean popularity per genre come from one pass grouped
    by genre; films per director and mean rating per director from one pass
    grouped by director.  Each mean only counts rows with its measure present.
    """
    ensure_checkpoint_dir(films.sparkSession)
    col = F.col
    per_genre = (films.where(col("genre").isNotNull()).groupBy("genre")
                 .agg(F.count(F.lit(1)).alias("films"),
                      exact_sum(col("popularity")).alias("pop_sum"),
                      F.count("popularity").alias("pop_n")).checkpoint())
    per_director = (films.where(col("director").isNotNull()).groupBy("director")
                    .agg(F.count(F.lit(1)).alias("films"), rating_total().alias("rating_sum"),
                         F.count("rating").alias("rated_films")).checkpoint())
    return {
        "genre_film_counts": per_genre.select("genre", "films"),
        "genre_avg_popularity": per_genre.where(col("pop_n") > 0).select(
            "genre", truncated_mean(col("pop_sum"), col("pop_n")).alias("avg_popularity")),
        "director_film_counts": per_director.select("director", "films"),
        "director_avg_rating": per_director.where(col("rated_films") > 0).select(
            "director", half_up_mean_1dp(col("rating_sum"), col("rated_films")).alias("avg_rating"),
            "rated_films"),
    }


def report_lines(films: DataFrame) -> DataFrame:
    """The whole report as lines with sort columns; order by ``ORDER`` to read it.

    The aggregates that several sections share are saved first, each from one
    scan of the films.
    """
    spark = films.sparkSession
    ensure_checkpoint_dir(spark)
    col = F.col
    fmt = F.format_string
    by_year = year_sections(yearly_cube(films).checkpoint())
    by_key = key_sections(films)
    actors = counts.actor_film_counts(films).checkpoint()
    directors = by_key["director_film_counts"]
    genres = by_key["genre_film_counts"]
    popularity = by_key["genre_avg_popularity"]
    ratings = by_key["director_avg_rating"]
    watched = by_year["most_watched_film_per_year"]
    views = by_year["avg_views_per_year"]
    title = _line(by_year["year_range"], 0, PART_CAPTION,
                  fmt("Film catalogue report, release years %s-%s", col("lo"), col("hi")))
    sections = [
        _section(1, "Share of films per release year", "year    percent      films",
                 by_year["films_per_year_share"],
                 fmt("%-7d %9.4f%% %8d", col("year"), col("pct"), col("films")),
                 num_key=col("year")),
        _section(2, "Films per lead actor", "films   actor", actors,
                 fmt("%-7d %s", col("films"), col("actor")), text_key=col("actor"),
                 headlines=[(winners.top_one(actors, F.desc("films"), F.desc("actor")),
                             fmt("Actor with most films: %s (%d)", col("actor"), col("films")))]),
        _section(3, "Films per director", "films   director", directors,
                 fmt("%-7d %s", col("films"), col("director")), text_key=col("director"),
                 headlines=[(winners.top_one(directors, F.desc("films"), F.desc("director")),
                             fmt("Director with most films: %s (%d)", col("director"),
                                 col("films")))]),
        _section(4, "Mean popularity figure per genre (truncated)", "popularity  genre",
                 popularity,
                 fmt("%-11d %s", col("avg_popularity"), col("genre")), text_key=col("genre"),
                 headlines=[(winners.top_one(popularity, F.desc("avg_popularity"), F.desc("genre")),
                             fmt("Most popular genre: %s (%d)", col("genre"),
                                 col("avg_popularity")))]),
        _section(5, "Films per genre", "films   genre", genres,
                 fmt("%-7d %s", col("films"), col("genre")), text_key=col("genre"),
                 headlines=[(winners.top_one(genres, F.desc("films"), F.desc("genre")),
                             fmt("Most made genre: %s (%d)", col("genre"), col("films")))]),
        _section(6, "Mean rating per director (rounded)", "rating  director",
                 ratings,
                 fmt("%-7.1f %s", col("avg_rating"), col("director")), text_key=col("director"),
                 headlines=[(winners.top_one(ratings.select("director", "avg_rating"),
                                             F.desc("avg_rating"), F.desc("director")),
                             fmt("Most successful director: %s (%.1f)", col("director"),
                                 col("avg_rating")))]),
        _section(7, "Most watched film per release year", "year    reviews     title", watched,
                 fmt("%-7d %-11d %s", col("year"), col("reviews"), col("title")),
                 num_key=col("year"),
                 headlines=[(winners.top_one(watched, F.desc("reviews"), F.desc("year")),
                             fmt("Most watched film: %s (%d, %d reviews)", col("title"),
                                 col("year"), col("reviews"))),
                            (winners.top_one(watched, F.asc("reviews"), F.desc("year")),
                             fmt("Least watched yearly winner: %s (%d, %d reviews)", col("title"),
                                 col("year"), col("reviews")))]),
        _section(8, "Mean reviews per release year (truncated)", "year    reviews", views,
                 fmt("%-7d %d", col("year"), col("avg_reviews")), num_key=col("year"),
                 headlines=[(winners.top_one(views, F.desc("avg_reviews"), F.desc("year")),
                             fmt("Best year: %d (%d reviews on average)", col("year"),
                                 col("avg_reviews"))),
                            (winners.top_one(views, F.asc("avg_reviews"), F.desc("year")),
                             fmt("Worst year: %d (%d reviews on average)", col("year"),
                                 col("avg_reviews")))]),
        _section(9, "Most made genre per release year", "year    films   genre",
                 by_year["top_genre_per_year"],
                 fmt("%-7d %-7d %s", col("year"), col("films"), col("genre")),
                 num_key=col("year")),
        _section(10, "Films per release year and language", "year    films   language",
                 by_year["year_language_counts"],
                 fmt("%-7d %-7d %s", col("year"), col("films"), col("language")),
                 num_key=col("year"), text_key=col("language")),
        _section(11, "Language of the most watched film per release year",
                 "year    reviews     language", by_year["most_watched_language_per_year"],
                 fmt("%-7d %-11d %s", col("year"), col("reviews"), col("language")),
                 num_key=col("year")),
        _section(12, "Hits and flops per language", "status  films   language",
                 status.hit_flop_by_language(films),
                 fmt("%-7s %-7d %s", col("status"), col("films"), col("language")),
                 text_key=col("language"), text_key2=col("status")),
    ]
    fixed = spark.createDataFrame(
        [row for rows, _ in sections for row in rows],
        "section int, part int, seq int, num_key bigint, text_key string, text_key2 string, "
        "line string").coalesce(1)
    report = title.unionByName(fixed)
    for _, parts in sections:
        for part in parts:
            report = report.unionByName(part)
    return report


def ordered(lines: DataFrame) -> DataFrame:
    """The report lines in reading order."""
    return lines.orderBy(*[F.col(c).desc_nulls_last() if c in _DESC else F.col(c).asc()
                           for c in ORDER])


def saved_lines(films: DataFrame) -> DataFrame:
    """The report's lines computed once and saved to the shared checkpoint folder.

    A distributed sort first samples its input to choose ranges; reading the
    saved lines keeps that pass from recomputing every analysis.
    """
    ensure_checkpoint_dir(films.sparkSession)
    return report_lines(films).checkpoint(eager=True)


def build_report(films: DataFrame, out: str) -> DataFrame:
    """Compute the report once, write it as the newest version under ``out``, return its lines."""
    lines = saved_lines(films)
    write_report(lines, out)
    return ordered(lines)


def write_report(lines: DataFrame, out: str) -> str:
    """Write the report as text, as a new version under ``out``; returns its folder.

    The new version replaces the earlier report for readers without deleting
    it.  The version is a folder of part files whose names follow the
    reading order.
    """
    return write_version(ordered(lines).select("line"), out, fmt="text")
