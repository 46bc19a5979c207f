"""Nearest spellings against comparing all pairs, and active users against exact counts."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from cinelytics import jobs
from cinelytics.functions.edits import pairs_within_edits, rests, within_edits
from cinelytics.functions.text import normalize_title_text
from cinelytics.operators import activity, lookup
from cinelytics.sources import tables
from tests.compare import duckdb_for


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def misspelt(rng, text: str) -> str:
    letters = list(text)
    for _ in range(rng.randint(0, 6)):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "😀"])
    return "".join(letters)


def test_texts_within_a_few_edits_are_all_found(spark):
    rng = random.Random(1)
    bases = ["".join(rng.choices("abcé ", k=rng.randint(0, 40))) for _ in range(40)]
    texts = sorted({misspelt(rng, b) for b in bases for _ in range(7)})
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    by_length = {(r.a, r.b, r.edits) for r in within_edits(
        table, table, [], lambda n: n * 15 // 100, shorter_too=False).collect()}
    fixed = {(r.a, r.b, r.edits) for r in within_edits(table, table, [], lambda n: 2).collect()}
    truth = {(a, b): edits_between(a, b) for a in texts for b in texts if abs(len(a) - len(b)) <= 8}
    assert fixed == {(a, b, n) for (a, b), n in truth.items() if n <= 2}
    assert by_length == {(a, b, n) for (a, b), n in truth.items() if len(b) >= len(a) and n * 100 <= 15 * len(b)}


def test_pairs_of_one_table_match_all_pairs(spark):
    # Made-up texts of up to 40 characters, so up to six edits, in two groups.
    rng = random.Random(2)
    bases = ["".join(rng.choices("abcé ", k=rng.randint(0, 40))) for _ in range(40)]
    rows = sorted({(rng.choice("xy"), misspelt(rng, b)) for b in bases for _ in range(9)})
    found = [tuple(r) for r in pairs_within_edits(spark.createDataFrame(rows, "role string, text string"), ["role"],
                                                  lambda n: n * 15 // 100).collect()]
    truth = set()
    for i, (role, a) in enumerate(rows):
        for other, b in rows[i + 1:]:
            most = 15 * max(len(a), len(b)) // 100
            if role == other and abs(len(a) - len(b)) <= most and edits_between(a, b) <= most:
                truth.add((role, a, b, edits_between(a, b)))
    assert max(r[3] for r in truth) > 3
    assert len(found) == len(truth) and set(found) == truth


def test_a_common_first_name_does_not_bring_names_together():
    # Made-up names: one first name with surnames that have little in common.
    rng = random.Random(3)
    names = ["Rajeeva " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(200)]
    holders = defaultdict(set)
    for name in names:
        for rest in rests(name, lambda n: n * 15 // 100):
            holders[rest].add(name)
    compared = {(a, b) for group in holders.values() for a in group for b in group if a < b}
    assert len(compared) <= 2


def test_rests_are_made_once_and_only_shared_ones_joined(spark):
    # Made-up names: some share rests, in a group, in none and across groups; one comes twice, one is like no other.
    rows = [("actor", "asha rao"), ("actor", "asha rao"), ("actor", "asha rai"), ("actor", "asha ra"), ("actor", ""),
            ("actor", "vikram seth"), ("director", "asha rao"), (None, "asha rao"), (None, "asha roo")]
    found = pairs_within_edits(spark.createDataFrame(rows, "role string, text string"), ["role"],
                               lambda n: n * 15 // 100)
    assert "left_over" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(map(tuple, found.collect())) == Counter([
        ("actor", "asha rao", "asha rao", 0), ("actor", "asha rai", "asha rao", 1), ("actor", "asha ra", "asha rao", 1),
        ("actor", "asha ra", "asha rai", 1), (None, "asha rao", "asha roo", 1)])


def test_name_variants_match_all_pairs(spark, odd_dir, sf_small):
    for base in (odd_dir, sf_small):
        films = tables.films(spark, base).select("actor", "director").collect()
        truth = set()
        for role in ("actor", "director"):
            names = Counter(normalize_title_text(r[role]) for r in films if r[role] is not None)
            names.pop("", None)
            ordered = sorted(names)
            for i, a in enumerate(ordered):
                for b in ordered[i + 1:]:
                    most = 15 * max(len(a), len(b)) // 100
                    if abs(len(a) - len(b)) <= most and sum((Counter(a) - Counter(b)).values()) <= most:
                        n = edits_between(a, b)
                        if n <= most:
                            truth.add((role, a, b, n, names[a], names[b]))
        assert {tuple(r) for r in jobs.person_name_variants(spark, base).collect()} == truth


def test_repaired_lookups_match_brute_force(spark, odd_dir, sf_small):
    for base in (odd_dir, sf_small):
        films = tables.films(spark, base).collect()
        requests = tables.lookup_requests(spark, base)
        known = {}
        for column in ("language", "genre"):
            spellings = defaultdict(Counter)
            for film in films:
                if film[column] is not None and normalize_title_text(film[column]):
                    spellings[normalize_title_text(film[column])][film[column]] += 1
            known[column] = {f: (sum(c.values()), min(c, key=lambda s: (-c[s], s))) for f, c in spellings.items()}
        found = Counter((f["year"], *(normalize_title_text(f[c]) for c in ("language", "genre"))) for f in films)

        def nearest(column, label):
            if label is None:
                return None, None
            text = normalize_title_text(label)
            near = min(((edits_between(text, f), -n, f) for f, (n, _) in known[column].items()), default=(3,))
            return (near[2], known[column][near[2]][1]) if near[0] <= 2 else (None, None)

        failed = {r["request_id"]: r for r in lookup.answered_requests(requests, tables.films(spark, base))
                  .where("status != 'ok'").collect()}
        got = jobs.repair_failed_lookups(spark, base).collect()
        assert sorted(r["request_id"] for r in got) == sorted(failed)
        cache = {}
        for r in got:
            asked = failed[r["request_id"]]
            typed = "".join((asked["year_text"] or "x").split())
            digits = typed[1:] if typed[:1] in ("+", "-") else typed
            year = int(typed) if digits.isdecimal() and -2**31 <= int(typed) < 2**31 else None
            labels = [cache.setdefault((c, asked[c]), nearest(c, asked[c])) for c in ("language", "genre")]
            assert (r["year"], r["language"], r["genre"]) == (year, labels[0][1], labels[1][1])
            complete = year is not None and labels[0][0] and labels[1][0]
            assert r["films"] == (found[(year, labels[0][0], labels[1][0])] if complete else 0)


def test_active_users_are_within_the_stated_error(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        exact = {r[0]: r[1:] for r in duckdb_for(base).execute(activity.ACTIVE_USERS_SQL).fetchall()}
        got = {r["day"]: r[1:] for r in jobs.active_users(spark, base).collect()}
        assert set(got) == set(exact)
        assert all(abs(a - b) <= 0.05 * b for day in exact for a, b in zip(got[day], exact[day]))


def test_any_range_is_answered_from_the_summaries(spark, sf_small):
    summaries = activity.daily_user_summaries(tables.lookup_requests(spark, sf_small), tables.film_opens(spark, sf_small))
    first, last = datetime.date(2025, 2, 3), datetime.date(2025, 5, 9)
    exact = duckdb_for(sf_small).execute(
        "SELECT count(DISTINCT user_id) FROM (SELECT user_id, requested_at AS moment FROM lookup_requests UNION ALL "
        "SELECT user_id, opened_at FROM film_opens) WHERE CAST(timezone('UTC', moment) AS DATE) BETWEEN ? AND ?",
        [first, last]).fetchone()[0]
    assert abs(activity.users_between(summaries, first, last).first()[0] - exact) <= 0.05 * exact
    assert activity.users_between(summaries, datetime.date(1990, 1, 1), datetime.date(1990, 1, 2)).first()[0] == 0
