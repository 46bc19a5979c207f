"""Graph, model and recommendation jobs checked against brute force on small built rows.

All names and films here are made up for the test.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cinelytics.operators import graph, lookup, model, recommend
from cinelytics.sources import tables
from tests.test_edge_cases import make_films


def brute_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for actor, director in rows:
        for v in ([f"A:{actor}"] if actor is not None else []) + ([f"D:{director}"] if director is not None else []):
            find(v)
        if actor is not None and director is not None:
            a, d = find(f"A:{actor}"), find(f"D:{director}")
            if a != d:
                parent[max(a, d)] = min(a, d)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_separation(rows):
    counts = Counter(a for a, _ in rows if a is not None)
    if not counts:
        return {}
    source = max(counts.items(), key=lambda kv: (kv[1], kv[0]))[0]
    by_actor, by_director = defaultdict(set), defaultdict(set)
    for a, d in rows:
        if a is not None and d is not None:
            by_actor[a].add(d)
            by_director[d].add(a)
    hops, queue = {source: 0}, deque([source])
    while queue:
        a = queue.popleft()
        for d in by_actor[a]:
            for b in by_director[d]:
                if b not in hops:
                    hops[b] = hops[a] + 1
                    queue.append(b)
    return hops


# A long chain (many rounds), a star, an isolated actor and director, an actor
# and a director sharing a name, and null ends.
PAIRS = ([(f"c{i}", f"k{i}") for i in range(12)] + [(f"c{i + 1}", f"k{i}") for i in range(11)]
         + [("hub", f"s{i}") for i in range(6)] + [("x", f"s{i}") for i in range(6)]
         + [("lonely", None), (None, "solo"), ("same", "same"), ("c0", "k0"), ("c0", "k0")])


def pair_films(spark, pairs):
    return make_films(spark, [(i, f"t{i}", 2000, "5.0", 1, 1, a, d, "g", "l")
                              for i, (a, d) in enumerate(pairs)])


def test_components_match_union_find(spark):
    films = pair_films(spark, PAIRS)
    got = {r.vertex: r.component for r in graph.collaboration_components(films).collect()}
    assert got == brute_components(PAIRS)


def test_components_on_sample_catalogue(spark, sf_small):
    films = tables.films(spark, sf_small)
    rows = [(r.actor, r.director) for r in films.select("actor", "director").collect()]
    got = {r.vertex: r.component for r in graph.collaboration_components(films).collect()}
    assert got == brute_components(rows)


def test_separation_matches_bfs(spark, sf_small):
    for films in (pair_films(spark, PAIRS), tables.films(spark, sf_small)):
        rows = [(r.actor, r.director) for r in films.select("actor", "director").collect()]
        got = {r.actor: r.hops for r in graph.actor_separation(films).collect()}
        assert got == brute_separation(rows)


def test_model_beats_predicting_the_mean(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    base, offsets = model.fit_rating_model(films)
    rated = films.where("rating is not null")
    scored = model.predict(rated, base, offsets).join(rated.select("film_id", "rating"), "film_id")
    mean = rated.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    row = scored.agg(F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("ours"),
                     F.avg(F.abs(F.lit(mean) - F.col("rating"))).alias("mean")).first()
    assert row.ours <= row.mean
    missing = model.predict_missing_ratings(films)
    assert missing.count() == films.where("rating is null").count()
    bounds = missing.agg(F.min("predicted_rating"), F.max("predicted_rating")).first()
    assert 1.0 <= bounds[0] and bounds[1] <= 10.0


def test_model_keeps_rows_with_null_features(spark):
    films = make_films(spark, [(1, "a", None, "8.0", 1, 1, None, None, None, None),
                               (2, "b", 2000, "6.0", 1, 1, "x", "y", "g", "l"),
                               (3, "c", None, None, 1, 1, None, None, None, None),
                               (4, "d", 2000, None, 1, 1, "new", "new", "new", "new")])
    got = {r.film_id for r in model.predict_missing_ratings(films).collect()}
    assert got == {3, 4}


def test_recommendations_against_brute_force(spark):
    t0 = datetime(2025, 3, 1)
    req_rows = [
        (1, t0, t0, 7, "2001", "Hindi", "Drama"),
        (2, t0, t0, 7, "2001", "Hindi", "Drama"),            # a second lookup of the same combination
        (3, t0, t0, 8, "1999", "Tamil", "Action"),
        (4, t0, t0, None, "2001", "Hindi", "Drama"),          # anonymous: no recommendations
        (5, t0, t0, 9, "x", "Hindi", "Drama"),                # unusable year
        (3, t0, t0, 8, "1999", "Tamil", "Action"),            # re-delivery
    ]
    requests = spark.createDataFrame(req_rows, "request_id bigint, requested_at timestamp, received_at timestamp, "
                                               "user_id bigint, year_text string, language string, genre string")
    film_rows = []
    fid = 0
    for year in range(1996, 2006):
        for lang, genre in (("Hindi", "Drama"), ("Tamil", "Action"), ("Hindi", "Comedy")):
            for k in range(3):
                fid += 1
                film_rows.append((fid, f"f{fid}", year, f"{5 + (fid * 7) % 5}.{fid % 10}", fid * 10, 1,
                                  "a", "d", genre, lang))
    films = make_films(spark, film_rows)
    got = defaultdict(list)
    for r in recommend.recommend_similar_films(requests, films, k=5).orderBy("user_id", "rank").collect():
        got[r.user_id].append(r.film_id)
    profile = {7: [(2001, "Hindi", "Drama")], 8: [(1999, "Tamil", "Action")]}
    expected = {}
    for user, looks in profile.items():
        cands = [f for f in film_rows
                 if any(f[8] == g and f[9] == lang and 0 < abs(f[2] - y) <= 2 for y, lang, g in looks)
                 and (f[2], f[9], f[8]) not in looks]
        cands.sort(key=lambda f: (-float(f[3]), -f[4], f[0]))
        expected[user] = [f[0] for f in cands[:5]]
    assert dict(got) == expected
    assert lookup.distinct_requests(requests).count() == 5


def test_many_lookups_bring_no_more_candidates(spark):
    # Ten films in each year; user 1 looked up every third year, user 2 only one.
    shortlist = spark.range(1000).select(
        F.col("id").alias("film_id"), F.lit("t").alias("title"), (1900 + F.col("id") % 100).cast("int").alias("year"),
        F.lit("Hindi").alias("language"), F.lit("Drama").alias("genre"), F.lit("7.0").cast("decimal(3,1)").alias("rating"),
        F.col("id").alias("reviews"), (10 - F.floor(F.col("id") / 100)).cast("int").alias("place"))
    looked = [(1, year, "Hindi", "Drama") for year in range(1900, 2000, 3)] + [(2, 1950, "Hindi", "Drama")]
    lookups = spark.createDataFrame(looked, "user_id bigint, year int, language string, genre string")
    found = defaultdict(set)
    for r in recommend.leading_candidates(lookups, shortlist, 10, 2).collect():
        found[r.user_id].add(r.film_id)
    assert len(found[1]) == 55 and len(found[2]) == 10 + 9 + 8 + 7
    best = [i for i in range(999, -1, -1) if i % 100 % 3][:10]
    assert found[1] >= set(best)


def test_lookups_at_the_ends_of_the_year_range_are_answered(spark):
    t0 = datetime(2025, 1, 1)
    years = [2**31 - 1, -2**31]
    requests = spark.createDataFrame([(i, t0, t0, i, str(y), "Hindi", "Drama") for i, y in enumerate(years)],
                                     "request_id bigint, requested_at timestamp, received_at timestamp, "
                                     "user_id bigint, year_text string, language string, genre string")
    films = make_films(spark, [(i, f"f{i}", y, "7.0", 1, 1, "a", "d", "Drama", "Hindi")
                               for i, y in enumerate([years[0] - 1, years[1] + 2])])
    found = recommend.recommend_similar_films(requests, films)
    assert dict(found.dtypes)["year"] == "int"
    assert {(r.user_id, r.film_id) for r in found.collect()} == {(0, 0), (1, 1)}


def test_sessions_split_after_more_than_thirty_minutes(spark):
    t0 = datetime(2025, 1, 1, 10, 0)
    gaps = [0, 30, 60, 91, 95, 95, 200]                     # minutes; exactly 30 continues
    rows = [(i, t0 + timedelta(minutes=m), t0, 1, "2001", "Hindi", "Drama") for i, m in enumerate(gaps)]
    rows += [(100, t0, t0, 2, "2001", "Hindi", "Drama"), (100, t0, t0, 2, "2001", "Hindi", "Drama")]
    requests = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, received_at timestamp, "
                                           "user_id bigint, year_text string, language string, genre string")
    got = sorted((r.user_id, r.session_start, r.session_end, r.requests)
                 for r in lookup.user_lookup_sessions(requests).collect())
    assert got == [
        (1, t0, t0 + timedelta(minutes=60), 3),
        (1, t0 + timedelta(minutes=91), t0 + timedelta(minutes=95), 3),
        (1, t0 + timedelta(minutes=200), t0 + timedelta(minutes=200), 1),
        (2, t0, t0, 1),
    ]


def test_model_beats_the_mean_on_held_out_films(spark, sf_mid):
    films = tables.films(spark, sf_mid)
    rated = films.where("rating is not null")
    held_out = F.pmod(F.xxhash64("film_id"), F.lit(5)) == 0
    train, test = rated.where(~held_out), rated.where(held_out)
    base, offsets = model.fit_rating_model(train)
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    scored = model.predict(test, base, offsets).join(test.select("film_id", "rating"), "film_id")
    row = scored.agg(F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("ours"),
                     F.avg(F.abs(F.lit(mean) - F.col("rating"))).alias("mean")).first()
    # Features are kept only when they help a validation slice, so on unseen films the
    # model is never worse than the mean by more than that slice's noise.
    assert row.ours <= row.mean + 0.005
