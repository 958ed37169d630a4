"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, percent):
    sets = {ident: shingle_set(text, size) for ident, text in rows}
    component = {ident: ident for ident in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {ident: (len(sets[ident]), component[ident], component[ident] == ident) for ident in sets}


def sample(rng, groups, copies):
    """Made-up texts: each group's first text, and copies with some words changed."""
    rows = []
    for _ in range(groups):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(rng.randint(20, 200))]
        for _ in range(rng.randint(1, copies)):
            changed = [rng.choice("xyz") * 3 if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in words]
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", "\t  "]).join(changed)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one TWO "), (9005, "one"), (9006, "É a b"), (9007, "é a b")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("size", "percent", "side"), [(3, 85, 2000), (5, 80, 3)])
def test_groups(spark, monkeypatch, size, percent, side):
    monkeypatch.setattr("strata.llm.near_duplicates.SIDE_MEMBERS", side)
    rows = sample(random.Random(size), 30, 12)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame, words=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text, "a"), (2, text, None), (7, text + " end", "c"), (8, None, "d"), (9, "", "e")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 8, 9]
    assert drop_near_duplicates(kept.limit(0)).count() == 0
