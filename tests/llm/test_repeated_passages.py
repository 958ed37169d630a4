"""Repeated passages against a brute-force pass over every start."""

from __future__ import annotations

import hashlib
import random

from strata.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, length):
    seen, out = set(), {}
    for ident, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            part = data[k : k + length]
            if part in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(part)
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[ident] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def sample(rng, count):
    """Made-up texts that share passages of many lengths, cut anywhere."""
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(4)]
    rows = []
    for k in range(count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            x = rng.choice(shared)
            a = rng.randint(0, len(x) - 1)
            parts += [x[a : a + rng.randint(60, 300)], " ".join(word() for _ in range(rng.randint(0, 30)))]
        rows.append((k * 3, "".join(parts)))
    rows += [(10_000, rows[0][1]), (10_001, "und " * 300), (10_002, "und " * 90), (10_003, None), (10_004, ""), (10_005, "x" * 99), (10_006, "x" * 100)]
    return rows


def compare(spark, rows, length=100):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in drop_repeated_passages(frame, length=length).collect()}
    assert got == brute_force(rows, length)


def test_matches_brute_force(spark):
    compare(spark, sample(random.Random(5), 80))


def test_lone_periodic_texts(spark):
    for rows in ([(1, "are " * 28 + "a")], [(1, "x" * 199)], [(1, "und " * 75 + "und")], [(1, "one two " * 20), (2, "one two " * 20)]):
        compare(spark, rows)


def test_crowded_buckets_and_slices(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.repeated_passages.BUCKET_REGIONS", 3)
    compare(spark, sample(random.Random(6), 60))


def test_empty_table_and_equal_rows(spark):
    compare(spark, [])
    frame = spark.createDataFrame([(1, "abc " * 5 + "x" * 120)] * 2, "doc_id long, text string")
    rows = drop_repeated_passages(frame).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
