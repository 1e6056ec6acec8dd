"""Title search and recurring teams against plain computations."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from marquee import specs
from marquee.plans import loads, search, teams


def _words(text: str) -> list[str]:
    folded = unicodedata.normalize("NFKC", text).casefold()
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
                   else " " for c in folded)
    return re.findall(r"[^ ]+", kept)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_best_titles(spark, request, folder):
    source = request.getfixturevalue(folder)
    titles, akas, ratings = (loads.current_table(spark, source, s).collect()
                             for s in (specs.TITLES, specs.AKAS, specs.RATINGS))
    names = {t.id: {t.primaryTitle, t.originalTitle} - {None} for t in titles}
    for a in akas:
        if a.movie_id in names and a.title is not None:
            names[a.movie_id].add(a.title)
    words = [(i, Counter(_words(n))) for i, own in names.items() for n in own]
    mean = sum(sum(w.values()) for _, w in words) / len(words)
    votes = {r.id: r.numVotes for r in ratings}
    label = {t.id: t.primaryTitle for t in titles}
    want = []
    for text in search.SEARCH_TEXTS:
        score = Counter()
        holding = {w: sum(w in c for _, c in words) for w in set(_words(text))}
        for i, c in words:
            s = sum(math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * c[w]
                    / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                    for w, n in holding.items() if c[w])
            score[i] = max(score[i], round(s, 6))
        best = sorted((i for i in score if score[i] > 0), key=lambda i: (
            -score[i], -(votes.get(i) or -1), i))[:10]
        want += [(text, k, i, label[i], score[i]) for k, i in enumerate(best, 1)]
    got = sorted(search.search_titles(spark, source).collect())
    assert [tuple(r[:4]) for r in got] == [w[:4] for w in sorted(want)]
    assert all(abs(r.score - w[4]) < 2e-6 for r, w in zip(got, sorted(want)))


def _plain_teams(casts: dict, people: int, titles: int) -> dict:
    """All intersections of casts, with the titles that have them whole."""
    casts = {t: frozenset(c) for t, c in casts.items()}
    found = set(casts.values())
    new = found
    while new:
        new = {a & b for a in new for b in casts.values() if len(a & b) >= people} - found
        found |= new
    shared = {team: sorted(t for t, c in casts.items() if team <= c)
              for team in found if len(team) >= people}
    return {tuple(sorted(team)): on for team, on in shared.items() if len(on) >= titles}


def _found(df) -> dict:
    rows = df.collect()
    got = {tuple(r.person_ids): r.movie_ids for r in rows}
    assert len(got) == len(rows)
    assert all((r.nb_people, r.nb_titles) == (len(r.person_ids), len(r.movie_ids)) for r in rows)
    return got


def test_teams_on_made_up_casts(spark):
    rng = random.Random(8)
    for always in ((), ("p05", "p11")):
        casts = {f"t{i:03}": {f"p{min(rng.randrange(14), rng.randrange(14)):02}"
                              for _ in range(rng.randrange(9))} | set(always)
                 for i in range(60)}
        # two long casts that share all but one person each
        casts |= {"u1": {f"q{k:02}" for k in range(25)} | set(always),
                  "u2": {f"q{k:02}" for k in range(1, 26)} | set(always)}
        rows = [(t, p) for t, c in casts.items() for p in c] * 2 + [("t001", None)]
        data = spark.createDataFrame(rows, "movie_id string, person_id string")
        casts = {t: c for t, c in casts.items() if c}
        assert _found(teams.teams_of(data)) == _plain_teams(casts, 3, 2)
    assert _found(teams.teams_of(data, 4, 5)) == _plain_teams(casts, 4, 5)
    assert teams.teams_of(data.limit(0)).count() == 0


def test_casts_keep_only_people_who_can_be_in_a_team(spark):
    # made-up credits: a, b and c meet twice; d and e meet twice, but nobody else does
    casts = {"t1": "abcx", "t2": "abcdey", "t3": "dez", "t4": "xyz", "t5": "dvw"}
    data = spark.createDataFrame([(t, p) for t, c in casts.items() for p in c],
                                 "movie_id string, person_id string")
    kept = {r.movie_id: r.others for r in teams._casts(data, 3, 2).collect()}
    assert kept == {"t1": ["a", "b", "c"], "t2": ["a", "b", "c"]}


def test_teams_of_the_catalogue(spark, small_dir):
    casts = {}
    for r in loads.current_table(spark, small_dir, specs.PRINCIPALS).collect():
        if r.person_id is not None:
            casts.setdefault(r.movie_id, set()).add(r.person_id)
    by_person = {}
    for title, cast in casts.items():
        for trio in combinations(sorted(cast), 3):
            by_person.setdefault(trio, []).append(title)
    related = {t for on in by_person.values() if len(on) > 1 for t in on}
    want = _plain_teams({t: casts[t] for t in related}, 3, 2)
    got = _found(teams.recurring_teams(spark, small_dir))
    assert got == want and got
