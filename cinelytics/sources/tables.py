"""Catalogue tables stored as Parquet, one folder or file per table.

``base_dir`` holds ``<name>.parquet`` for each table.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan, so a job
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILMS = "films"
FILM_LINES = "film_lines"
RATING_SNAPSHOTS = "rating_snapshots"
LOOKUP_REQUESTS = "lookup_requests"
MENU_CHOICES = "menu_choices"
FILM_OPENS = "film_opens"

# Column order of the typed catalogue.
FILM_COLUMNS = ["film_id", "title", "year", "rating", "reviews", "popularity",
                "actor", "director", "genre", "language"]
FILM_SCHEMA = ("film_id bigint, title string, year int, rating decimal(3,1), "
               "reviews bigint, popularity bigint, actor string, "
               "director string, genre string, language string")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILMS)


def film_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILM_LINES)


def rating_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RATING_SNAPSHOTS)


def lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOOKUP_REQUESTS)


def menu_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MENU_CHOICES)


def film_opens(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILM_OPENS)
