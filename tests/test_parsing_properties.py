"""The line classifier agrees with a plain statement of the rules on random lines.

Lines are generated from field pieces that hit each rule's edges: signs, padding, overflow,
two decimals, text, empty fields and extra or missing fields.
"""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelytics.functions.parsing import HEADER_LINE
from cinelytics.plans import ingest

INTEGER = re.compile(r" *[+-]?[0-9]+ *")
RATING = re.compile(r" *[0-9]+(\.[0-9])? *")


def expected(value: str):
    """(class, typed fields) by the rules, written directly."""
    if value == HEADER_LINE:
        return "header", None
    fields = value.split(",")
    if len(fields) < 9:
        return "bad", None
    year, rating, reviews, popularity, language = fields[1], fields[2], fields[3], fields[4], fields[8]

    def integer(text, bits):
        if not text.strip(" "):
            return True, None
        ok = INTEGER.fullmatch(text) and -2**(bits - 1) <= int(text) < 2**(bits - 1)
        return (True, int(text)) if ok else (False, None)

    stars = (True, None) if not rating.strip(" ") else (
        bool(RATING.fullmatch(rating)) and Decimal(rating.strip()) < 100, rating.strip())
    numbers = [integer(year, 32), stars, integer(reviews, 64), integer(popularity, 64)]
    if not all(ok for ok, _ in numbers) or language == "":
        return "bad", None
    year, rating, reviews, popularity = (value for _, value in numbers)
    return "good", (fields[0], year, None if rating is None else Decimal(rating), reviews, popularity,
                    fields[5], fields[6], fields[7], language)


numbers = st.sampled_from(["2001", " 2004 ", "+7", "-3", "0", "", "x", "19.5", "N/A", "2147483647",
                           "2147483648", "-2147483649", "  ", "99999999999999999999", "9223372036854775807",
                           "007"])
ratings = st.sampled_from(["8", "8.0", "8.25", "99.9", "100.0", "0.5", " 7.5 ", "", " ", "high", "-1.0",
                           "8.", ".5", "0099.9"])
texts = st.sampled_from(["Ana", "", " x ", "#Tag", "ಹಾದಿ", "Hindi", "a]b"])
field_lists = st.tuples(texts, numbers, ratings, numbers, numbers, texts, texts, texts, texts,
                        st.lists(texts, max_size=2)).map(lambda t: list(t[:9]) + t[9])
lines = st.one_of(
    st.just(HEADER_LINE), st.just(HEADER_LINE.lower()), st.just("\ufeff" + HEADER_LINE),
    field_lists.map(",".join),
    field_lists.map(lambda f: ",".join(f[:8])),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_classifier_matches_the_rules(spark, values):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no bigint, value string")
    classified = {r.line_no: r for r in ingest.classify_lines(df).collect()}
    good = {r.line_no: r for r in ingest.ingest_film_lines(df).collect()}
    for i, v in enumerate(values):
        cls, typed = expected(v)
        assert classified[i + 1].line_class == cls, v
        if cls == "good":
            r = good[i + 1]
            assert (r.title, r.year, r.rating, r.reviews, r.popularity, r.actor, r.director,
                    r.genre, r.language) == typed, v


YEAR_PIECES = ["0", "1", "2", "9", "१", "२", "٠", "٥", "২", "１",
               "\U0001d7ce", "+", "-", " ", "x", ".", "²", "Ⅰ", ""]


def expected_year(text):
    """A year is an optional sign then decimal digits of any script, fitting 32 bits."""
    if text is None or not re.fullmatch(r"[+-]?\d+", text, re.UNICODE):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(YEAR_PIECES), max_size=12).map("".join), min_size=1,
                max_size=30))
def test_typed_year_matches_python(spark, texts):
    from pyspark.sql import functions as F
    from cinelytics.functions.text import parse_typed_year
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.y for r in df.select("i", parse_typed_year(F.col("t")).alias("y")).collect()}
    assert got == {i: expected_year(t) for i, t in enumerate(texts)}
