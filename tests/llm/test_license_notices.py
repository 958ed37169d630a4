"""License labels of small made-up texts against a plain comparison of all lines with all notices."""

from __future__ import annotations

import math
import random
import re

from strata.llm.license_notices import NOTICES, PHRASES, find_licenses, notice_lines

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_phrases_are_counted_at_every_place(spark):
    texts = {
        1: "The MIT License, and the mit\nlicense again; GNU General Public License.",
        2: "permit license, mit-license and MIT  LICENSES",
        3: "général MİT license K",
        4: "general public general public license",
        5: "", 6: None, 7: "!?\n\n", 8: "Apache License " * 30_000,
    }
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' AS labels", "2 AS id")).collect()}
    assert len(got) == len(texts)
    for k, text in texts.items():
        own = plain_words(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        r = got[k]
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score == 1.0 or not places)


def test_every_line_that_holds_enough_of_a_notice_is_found(spark):
    rng = random.Random(3)
    notices = [(label, notice) for label, own in NOTICES.items() for notice in own]
    filler = "the of and under this software rose walk river license version terms 4 0 by".split()
    rows = []
    for k in range(400):
        lines = []
        for _ in range(rng.randint(1, 3)):
            own = rng.choice(notices)[1].split() + rng.choices(filler, k=rng.randint(0, 8))
            own = [w for w in own if rng.random() > rng.choice([0.0, 0.1, 0.25])]
            rng.shuffle(own)
            lines.append(" ".join(own))
        rows.append((k, "\n".join(lines)))
    expected = set()
    for k, text in rows:
        for place, line in enumerate(text.split("\n")):
            held, matches = set(plain_words(line)), []
            for label, notice in notices:
                own = set(plain_words(notice))
                if len(own & held) >= math.ceil(0.8 * len(own) - 1e-9):
                    matches.append((own & held, label, len(own & held) / len(own)))
            expected |= {(k, place, label, share) for common, label, share in matches if not any(common < other or common == other and share < more for other, _, more in matches)}
    got = [tuple(r) for r in notice_lines(spark.createDataFrame(rows, "id long, text string")).collect()]
    assert set(got) == expected and len(expected) > 300


def test_labels_of_notices_and_repeated_rows(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (1, "nothing here"), (None, "Licensed under CC BY 4.0."), (3, "nothing"), (4, "Released under the MIT License.")] * 2
    got = sorted((r.doc_id or 0, r.n_words, r.labels, r.score) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(0, 6, "cc-by", 1.0), (1, 7, "cc-by-nc", 1.0), (1, 2, "cc-by-nc", 1.0), (3, 1, "", 0.0), (4, 5, "mit", 1.0)] * 2)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    plain = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), phrases={}, notices={}).collect()
    assert {(r.n_base, r.labels, r.score) for r in plain} == {(0, "", 0.0)}
