"""Item search against plain edit distance, and the packing rules."""

from __future__ import annotations

import random
from collections import defaultdict

from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm.corpus_jobs import packed_documents
from strata.llm.decontamination import ItemFinder, contaminated_documents, drop_contaminated, within_distance
from strata.llm.packing import pack_documents


def least_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for k, own in enumerate(pattern):
            new.append(min(new[-1] + 1, row[k + 1] + 1, row[k] + (own != char)))
        row, best = new, min(best, new[-1])
    return best


def changed(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        chars[k] = rng.choice(["", "z", chars[k] + "q"])
    return "".join(chars)


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(20)) + changed(rng, pattern, rng.randint(0, 9))
        errors = rng.randint(0, 8)
        assert within_distance(pattern, text, errors) == (least_distance(pattern, text) <= errors)


def test_items_with_edits_are_found(spark):
    rng = random.Random(2)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(n))
    items = [(k, line(30)) for k in range(12)] + [(50, None), (51, "the"), (52, "")]
    rows, expected = [], {}
    for k in range(60):
        held = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        parts = [line(20)]
        for item in held:
            text = items[item][1]
            parts += [changed(rng, text, int(0.05 * len(text))).upper().replace(" ", "\n  "), line(15)]
        rows.append((k, " ".join(parts)))
        expected[k] = sorted(held)
    rows += [(100, None), (101, ""), (102, line(50_000))]
    expected |= {100: [], 101: [], 102: []}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.kept) for r in contaminated_documents(documents, benchmark).collect()}
    assert got == {k: (v, not v) for k, v in expected.items()}
    kept = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert kept == {k for k, v in expected.items() if not v}
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "2 + 2"), (3, ""), (4, None), (5, "cat")], "item_id long, text string")
    texts = {1: "He asked: who  wrote\nit? Nobody.", 2: "who wrote its end", 3: "12 + 2 is 14; 2 + 2", 4: "concatenate", 5: "a Cat", 6: "who wrot it?"}
    got = contaminated_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.item_ids for r in got} == {1: [1], 2: [], 3: [2], 4: [], 5: [5], 6: []}


def test_packing_keeps_every_token_and_no_conflict(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.packing.GROUP_DOCUMENTS", 150)
    rng = random.Random(3)
    rows = [(k, int(rng.lognormvariate(5.5, 1.2)), rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, k, 7, 8])) for k in range(600)]
    rows += [(1000, 0, "a", 1), (1001, None, "a", 1), (1002, 10_000, None, None), (1003, 3, "a", 1), (1003, 3, "a", 1)]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long"), capacity=1024, per_source=2).collect()
    about = {r[0]: r for r in rows}
    tokens, bins = defaultdict(int), defaultdict(list)
    for p in placed:
        tokens[p.doc_id] += p.n_tokens
        bins[p.bin_id].append(p)
    assert tokens == {r[0]: r[1] * (2 if r[0] == 1003 else 1) for r in rows if r[1]}
    for own in bins.values():
        own.sort(key=lambda p: p.bin_start)
        assert own[0].bin_start == 0 and all(a.bin_start + a.n_tokens == b.bin_start for a, b in zip(own, own[1:], strict=False))
        assert own[-1].bin_start + own[-1].n_tokens <= 1024
        clusters = [about[p.doc_id][3] for p in own if about[p.doc_id][3] is not None]
        sources = [about[p.doc_id][2] for p in own if about[p.doc_id][2] is not None]
        assert len(clusters) == len(set(clusters)) and all(sources.count(s) <= 2 for s in sources)
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long, source string, cluster long")).count() == 0


def test_near_copies_lie_in_different_sequences(spark, monkeypatch, tmp_path):
    """Made-up texts, and a made-up vocabulary in which every word is one token."""
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    monkeypatch.setattr("strata.llm.corpus_jobs.read_vocabulary", lambda: tokenizer.to_str().encode())
    words = [f"é{k}" for k in range(200)]
    other = " ".join(f"w{k}" for k in range(200))
    rows = [(1, " ".join(words), "a"), (2, " ".join([*words[:-1], "end"]), "b"), (3, " ".join(words).upper(), "c"), (4, other, "d"), (5, " \n", "e"), (6, " \n", "f"), (7, None, "g")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = packed_documents(spark, str(tmp_path)).collect()
    bins = {p.doc_id: p.bin_id for p in placed}
    assert len(placed) == len(bins) == len(rows)
    assert len({bins[1], bins[2], bins[3]}) == 3 and bins[5] != bins[6]
    assert len(set(bins.values())) == 3


def test_items_with_repeated_pieces_are_found_as_by_brute_force():
    dice = random.Random(5)
    held = 0
    for _ in range(400):
        items = [(k, "".join(dice.choices("ab", k=20))) for k in range(3)]
        text = "".join(dice.choices("ab", k=60))
        expected = [k for k, item in items if least_distance(item, text) <= 3]
        assert ItemFinder(items, 0.15).items_in(text) == expected
        held += len(expected)
    assert 100 < held < 1100
