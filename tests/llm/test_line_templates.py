"""Recurring line templates on small made-up documents."""

from __future__ import annotations

import random

from strata.llm.line_templates import drop_recurring_lines


def test_boilerplate_goes_and_own_text_stays(spark):
    own = lambda k: " ".join(f"{chr(97 + (k * j) % 26) * 4}{chr(97 + j % 26)}" for j in range(20))
    rows = [(k, f"{own(k)}\nPage {k} of 40, printed by user {k}\nThis was posted in {['news', 'sport', 'travel', 'culture'][k % 4]} by the editors of this site\n\n{own(k + 50)}", "x") for k in range(1, 13)]
    copied = "\n".join(own(300 + j) for j in range(4))
    rows += [(100 + k, copied, "x") for k in range(15)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "Page 7 of 40, printed by user nine", None), (203, "\n\n", "x")]
    out = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, template string"))
    assert out.columns == ["doc_id", "text", "template", "n_dropped_lines"]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in out.collect()}
    for k in range(1, 13):
        assert got[k] == (f"{own(k)}\n\n{own(k + 50)}", 2)
    assert all(got[100 + k] == (copied, 0) for k in range(15))
    assert (got[200], got[201], got[203]) == ((None, 0), ("", 0), ("\n\n", 0))
    assert got[202] == ("", 1)  # nothing but a line that recurs


def made_up_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]


def test_what_only_near_copies_share_stays(spark):
    lines = [made_up_words(k, 20) for k in range(5)]
    rows = []
    for copy in range(200):
        changed = [line[:] for line in lines]
        for k in (0, 2, 4):
            changed[k][(copy + k) % 20] = f"changed{chr(97 + copy % 26)}{chr(97 + copy // 26)}"
        rows.append((copy, "\n".join(map(" ".join, changed)), copy))
    out = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, _id long"))
    assert sorted(map(tuple, out.collect())) == [(*row, 0) for row in rows]


def test_a_long_notice_on_short_pages_goes(spark):
    notice = " ".join(made_up_words(1, 60))
    pages = {k: " ".join(made_up_words(100 + k, 40)) for k in range(300)}
    rows = [(k, f"{own}\n{notice}") for k, own in pages.items()]
    out = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == pages


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_recurring_lines(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d")] * 20, "doc_id long, text string")
    assert [r.text for r in drop_recurring_lines(twice).collect()] == ["a b c d"] * 20
