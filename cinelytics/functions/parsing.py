"""Parsing and validating raw catalogue export lines, as column expressions.

An export line is nine comma-separated fields with no quoting:
TITLE, YEAR, RATING, REVIEWS, POPULARITY, CAST, DIRECTOR, GENRE, LANGUAGE.
Everything here is a JVM-side expression, so parsing runs inside whole-stage
code generation and never throws on a bad line: invalid values become null
and the line is classed as bad instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact header line of a catalogue export.
HEADER_LINE = "TITLE,YEAR,RATING,REVIEWS,POPULARITY,CAST,DIRECTOR,GENRE,LANGUAGE"

# Numeric fields: an optional sign and ASCII digits, surrounding spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Ratings: digits with at most one fractional digit, surrounding spaces allowed.
RATING_PATTERN = r"^ *[0-9]+(\.[0-9])? *\z"

LINE_CLASS_HEADER = "header"
LINE_CLASS_GOOD = "good"
LINE_CLASS_BAD = "bad"


def split_fields(value: Column) -> Column:
    """Split at every comma, keeping empty trailing fields."""
    return F.split(value, ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 1-based position, or null when the line is too short."""
    return F.get(fields, position - 1)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Text to an integer type; null unless it is a well-formed value that fits."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast(sql_type))


def parse_rating(text: Column) -> Column:
    """Text to decimal(3,1); null unless well-formed and below 100."""
    return F.when(text.rlike(RATING_PATTERN), F.trim(text).try_cast("decimal(3,1)"))


def _usable(text: Column, number: Column) -> Column:
    """Whether a numeric field is blank, which stands for a null, or holds a well-formed number."""
    return (F.trim(text) == "") | number.isNotNull()


def parsed_line(value: Column) -> Column:
    """A struct of the nine typed fields of one line plus ``is_valid``.

    A line is valid when it has at least nine fields, a 32-bit year, 64-bit
    reviews and popularity, a rating below 100 with at most one decimal, and a
    non-empty ninth field.  Each of the four numbers may be missing: exports
    write a null as an empty field, and spaces around a number do not count.
    Fields past the ninth are ignored; text fields are kept exactly as written.
    """
    fields = split_fields(value)
    year = parse_integer(field(fields, 2), "int")
    rating = parse_rating(field(fields, 3))
    reviews = parse_integer(field(fields, 4), "bigint")
    popularity = parse_integer(field(fields, 5), "bigint")
    language = field(fields, 9)
    is_valid = (
        (F.size(fields) >= 9)
        & _usable(field(fields, 2), year) & _usable(field(fields, 3), rating)
        & _usable(field(fields, 4), reviews) & _usable(field(fields, 5), popularity)
        & (language != "")
    )
    return F.struct(
        field(fields, 1).alias("title"),
        year.alias("year"),
        rating.alias("rating"),
        reviews.alias("reviews"),
        popularity.alias("popularity"),
        field(fields, 6).alias("actor"),
        field(fields, 7).alias("director"),
        field(fields, 8).alias("genre"),
        language.alias("language"),
        F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
    )


def line_class(value: Column, parsed: Column) -> Column:
    """'header', 'good' or 'bad' for a line and its parsed struct."""
    return (F.when(value == F.lit(HEADER_LINE), F.lit(LINE_CLASS_HEADER))
            .when(parsed["is_valid"], F.lit(LINE_CLASS_GOOD))
            .otherwise(F.lit(LINE_CLASS_BAD)))
