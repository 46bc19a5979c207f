"""The title lookup: find films by year, language and genre, and answer the log of lookups.

The lookup form matches all three values exactly (case, spaces and Unicode
form matter).  A single lookup is a filter that Catalyst pushes into the
Parquet scan; it never builds the title index first.  Answering the whole
request log joins each distinct request with film counts per
(year, language, genre): the catalogue side is aggregated before the join,
so a hot combination is one row there, and adaptive execution splits the hot
partition on the request side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import utc_day
from cinelytics.functions.ordinal import with_positions
from cinelytics.functions.text import decimal_digit_sql_translation, parse_typed_year
from cinelytics.session import ensure_checkpoint_dir

# The two lines the lookup form shows when nothing matches.
NO_MATCH_MESSAGE = ["Oops !", "No films found"]

STATUS_OK = "ok"
STATUS_NO_MATCH = "no_match"
STATUS_BAD_YEAR = "bad_year"

SESSION_GAP_SECONDS = 30 * 60


def _matching(films: DataFrame, year: int, language: str, genre: str) -> DataFrame:
    return films.where((F.col("year") == F.lit(year)) & (F.col("language") == F.lit(language))
                       & (F.col("genre") == F.lit(genre)))


def find_films(films: DataFrame, year: int, language: str, genre: str) -> DataFrame:
    """Films of one year, language and genre; exact matching, all three required."""
    return _matching(films, year, language, genre).select("film_id", "title")


def find_films_sql(year: int, language: str, genre: str) -> str:
    """The same lookup in SQL, for checking."""
    lang = language.replace("'", "''")
    gen = genre.replace("'", "''")
    return (f"SELECT film_id, title FROM films WHERE year = {int(year)} "
            f"AND language = '{lang}' AND genre = '{gen}'")


def find_films_or_message(films: DataFrame, year: int, language: str, genre: str) -> DataFrame:
    """The form's answer: matching titles in code-point order with positions, or two message lines.

    Duplicate titles are kept, in the order of their listing ids.  Positions
    come from a distributed sort on title and id, so neither many titles nor one
    title on most rows is numbered in one task.
    """
    spark = films.sparkSession
    titles = _matching(films, year, language, genre).where(F.col("title").isNotNull()).select("title", "film_id")
    positioned = with_positions(titles, [F.col("title"), F.col("film_id")]).select("position", "title")
    found = titles.select(F.count(F.lit(1))).scalar()
    message = (spark.createDataFrame(list(enumerate(NO_MATCH_MESSAGE, start=1)),
                                     "position bigint, title string")
               .where(found == 0))
    return positioned.unionByName(message)


def find_films_or_message_sql(year: int, language: str, genre: str) -> str:
    base = find_films_sql(year, language, genre) + " AND title IS NOT NULL"
    return f"""
WITH t AS ({base})
SELECT row_number() OVER (ORDER BY title) AS position, title FROM t
UNION ALL
SELECT * FROM (VALUES (1, 'Oops !'), (2, 'No films found')) m(position, title)
WHERE (SELECT count(*) FROM t) = 0
"""


def title_index(films: DataFrame) -> DataFrame:
    """Titles per (year, language, genre), ascending, one entry per row.

    The index is the answer itself, so each group's titles are one array;
    ``collect_list`` runs map-side first, and a group whose titles are all
    null gets an empty list.
    """
    present = films.where(F.col("year").isNotNull() & F.col("language").isNotNull()
                          & F.col("genre").isNotNull())
    return (present.groupBy("year", "language", "genre")
            .agg(F.sort_array(F.collect_list("title")).alias("titles")))


TITLE_INDEX_SQL = """
SELECT year, language, genre,
       coalesce(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), []) AS titles
FROM films WHERE year IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL
GROUP BY year, language, genre
"""


def titles_as_text(films: DataFrame) -> DataFrame:
    """The title index with each group's titles joined by line feeds, as the form shows them."""
    return title_index(films).select("year", "language", "genre",
                                     F.array_join("titles", "\n").alias("titles_text"))


TITLES_AS_TEXT_SQL = """
SELECT year, language, genre,
       coalesce(array_to_string(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), chr(10)), '') AS titles_text
FROM films WHERE year IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL
GROUP BY year, language, genre
"""


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Re-deliveries are exact copies of the whole row, so removing duplicate
    rows leaves one row per request.  That is a hash aggregate on all
    columns, which collapses copies inside each task before the shuffle;
    ``dropDuplicates`` on the id alone would plan a sort-based aggregate.
    """
    return requests.distinct()


def answered_requests(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Each distinct request with its parsed year, status and number of matching films."""
    combos = (films.where(F.col("year").isNotNull() & F.col("language").isNotNull()
                          & F.col("genre").isNotNull())
              .groupBy(F.col("year").alias("parsed_year"), "language", "genre")
              .agg(F.count(F.lit(1)).alias("catalogue_matches")))
    if not requests.isStreaming:
        # Saved counts keep the join's sides plain shuffles, so a hot combination can be split.
        ensure_checkpoint_dir(films.sparkSession)
        combos = combos.checkpoint()
    asked = distinct_requests(requests).withColumn("parsed_year", parse_typed_year(F.col("year_text")))
    joined = asked.join(combos, ["parsed_year", "language", "genre"], "left")
    matches = F.when(F.col("parsed_year").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("catalogue_matches"), F.lit(0))).cast("bigint")
    status = (F.when(F.col("parsed_year").isNull(), F.lit(STATUS_BAD_YEAR))
              .when(matches > 0, F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_NO_MATCH)))
    return joined.select("request_id", "requested_at", "user_id", "year_text", "language",
                         "genre", "parsed_year", status.alias("status"), matches.alias("matches"))


_ANSWERED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests),
p AS (SELECT *, CASE WHEN regexp_full_match({decimal_digit_sql_translation('year_text')}, '[+-]?[0-9]+')
                     THEN TRY_CAST({decimal_digit_sql_translation('year_text')} AS INTEGER) END AS parsed_year
      FROM r),
c AS (SELECT year, language, genre, count(*) AS n FROM films
      WHERE year IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT p.*, CASE WHEN p.parsed_year IS NULL THEN 0 ELSE coalesce(c.n, 0) END AS matches
      FROM p LEFT JOIN c ON c.year = p.parsed_year AND c.language = p.language AND c.genre = p.genre)
"""


def answer_lookup_requests(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Every distinct lookup with its status ('ok', 'no_match', 'bad_year') and match count."""
    return answered_requests(requests, films).select("request_id", "status", "matches")


ANSWER_LOOKUP_REQUESTS_SQL = _ANSWERED_SQL + """
SELECT request_id,
       CASE WHEN parsed_year IS NULL THEN 'bad_year' WHEN matches > 0 THEN 'ok' ELSE 'no_match' END AS status,
       CAST(matches AS BIGINT) AS matches
FROM a
"""


def lookup_hit_rate_by_language(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Per submitted language, how many lookups found at least one film."""
    answered = answered_requests(requests, films).where(F.col("language").isNotNull())
    return (answered.groupBy("language")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == STATUS_OK, F.lit(1))).alias("ok"))
            .withColumn("hit_rate", F.col("ok").cast("double") / F.col("requests")))


LOOKUP_HIT_RATE_BY_LANGUAGE_SQL = _ANSWERED_SQL + """
SELECT language, count(*) AS requests,
       count(*) FILTER (WHERE parsed_year IS NOT NULL AND matches > 0) AS ok,
       (count(*) FILTER (WHERE parsed_year IS NOT NULL AND matches > 0)) / count(*) AS hit_rate
FROM a WHERE language IS NOT NULL GROUP BY language
"""


def lookup_outcomes_per_day(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Daily counts of lookups that matched, matched nothing, or carried an unusable year."""
    answered = answered_requests(requests, films)
    return (answered.groupBy(utc_day(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == STATUS_OK, F.lit(1))).alias("ok"),
                 F.count(F.when(F.col("status") == STATUS_NO_MATCH, F.lit(1))).alias("no_match"),
                 F.count(F.when(F.col("status") == STATUS_BAD_YEAR, F.lit(1))).alias("bad_year")))


LOOKUP_OUTCOMES_PER_DAY_SQL = _ANSWERED_SQL + """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE parsed_year IS NOT NULL AND matches > 0) AS ok,
       count(*) FILTER (WHERE parsed_year IS NOT NULL AND matches = 0) AS no_match,
       count(*) FILTER (WHERE parsed_year IS NULL) AS bad_year
FROM a GROUP BY 1
"""


def popular_lookup_combos(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested (year_text, language, genre) combinations, as typed."""
    keys = ["year_text", "language", "genre"]
    present = distinct_requests(requests)
    for key in keys:
        present = present.where(F.col(key).isNotNull())
    top = (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
           .orderBy(F.desc("requests"), *keys).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), *keys)).cast("int")
    return top.select(rank.alias("rank"), *keys, "requests")


POPULAR_LOOKUP_COMBOS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests),
c AS (SELECT year_text, language, genre, count(*) AS requests FROM r
      WHERE year_text IS NOT NULL AND language IS NOT NULL AND genre IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, year_text, language, genre) AS INTEGER) AS rank,
       year_text, language, genre, requests
FROM c ORDER BY rank LIMIT 20
"""


def _menu_values(df: DataFrame) -> DataFrame:
    """(menu, value) pairs: each row's language under 'language' and genre under 'genre'."""
    pairs = df.select(F.inline(F.array(
        F.struct(F.lit("language").alias("menu"), F.col("language").alias("value")),
        F.struct(F.lit("genre").alias("menu"), F.col("genre").alias("value")))))
    return pairs.where(F.col("value").isNotNull())


def _outside_menu(counted: DataFrame, menus: DataFrame) -> DataFrame:
    # The form's menus are a fixed list of a few dozen labels, so broadcasting
    # them is bounded whatever the size of the catalogue.
    labels = menus.select("menu", F.col("label").alias("value")).distinct()
    return counted.join(F.broadcast(labels), ["menu", "value"], "left_anti")


def requests_outside_menu(requests: DataFrame, menus: DataFrame) -> DataFrame:
    """Submitted languages and genres that the form's menus do not offer."""
    counted = (_menu_values(distinct_requests(requests))
               .groupBy("menu", "value").agg(F.count(F.lit(1)).alias("requests")))
    return _outside_menu(counted, menus)


REQUESTS_OUTSIDE_MENU_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests),
v AS (SELECT 'language' AS menu, language AS value FROM r UNION ALL SELECT 'genre', genre FROM r)
SELECT menu, value, count(*) AS requests FROM v
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM menu_choices m WHERE m.menu = v.menu AND m.label = v.value)
GROUP BY menu, value
"""


def menu_coverage_gaps(films: DataFrame, menus: DataFrame) -> DataFrame:
    """Catalogue languages and genres the form cannot offer, with their film counts."""
    counted = _menu_values(films).groupBy("menu", "value").agg(F.count(F.lit(1)).alias("films"))
    return _outside_menu(counted, menus)


MENU_COVERAGE_GAPS_SQL = """
WITH v AS (SELECT 'language' AS menu, language AS value FROM films UNION ALL SELECT 'genre', genre FROM films)
SELECT menu, value, count(*) AS films FROM v
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM menu_choices m WHERE m.menu = v.menu AND m.label = v.value)
GROUP BY menu, value
"""


def user_lookup_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each known user's lookups grouped into sessions split by gaps over ``gap_seconds``.

    Requests are first reduced to one row per (user, time bucket of
    ``gap_seconds``): two requests in one bucket are never more than a gap
    apart, so a session can only start at a bucket's earliest request.  The
    ordered scan that finds session starts then runs over buckets, whose
    number per user is bounded by the time span, not by how many lookups the
    busiest user makes.
    """
    known = distinct_requests(requests).where(F.col("user_id").isNotNull())
    micros = F.unix_micros("requested_at")
    gap_micros = gap_seconds * 1_000_000
    buckets = (known.groupBy("user_id", F.floor(micros / F.lit(gap_micros)).alias("bucket"))
               .agg(F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
                    F.count(F.lit(1)).alias("n")))
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_at").over(by_user)
    starts = buckets.withColumn(
        "new_session",
        F.when(prev_last.isNull()
               | (F.unix_micros("first_at") - F.unix_micros(prev_last) > F.lit(gap_micros)), 1)
        .otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(
            by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
                 F.sum("n").alias("requests"))
            .select("user_id", "session_start", "session_end", "requests"))


USER_LOOKUP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests WHERE user_id IS NOT NULL),
g AS (SELECT user_id, requested_at,
             CASE WHEN lag(requested_at) OVER w IS NULL
                    OR requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY requested_at)),
n AS (SELECT user_id, requested_at, sum(s) OVER (PARTITION BY user_id ORDER BY requested_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests
FROM n GROUP BY user_id, sid
"""
