"""The clause grammar's rules, and its accuracy on labels it has not seen.

All texts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm.toxicity import ClauseMatcher, score_toxicity


def test_clauses_are_read_as_a_whole():
    matcher = ClauseMatcher(["fool"])
    assert matcher.outcomes("What a foolish plan.") == ["insult"]
    assert matcher.outcomes("You are a FOOL! Go.") == ["aimed"]
    assert matcher.outcomes("He is not a fool, really.") == ["denied"]
    assert matcher.outcomes("She said what a fool. Rain falls.") == ["reported"]
    assert matcher.outcomes("We will kill you soon.") == ["threat"]
    assert matcher.outcomes("They kill weeds. You know.") == []
    assert matcher.outcomes("A tomfoolery") == []
    assert matcher.outcomes("fool " * 500 and "") == []


def test_a_clause_is_read_to_its_end_and_no_further():
    matcher = ClauseMatcher(["idiot"])
    between = "and so on " * 60
    assert matcher.outcomes(f"She said {between} idiot") == ["reported"]
    assert matcher.outcomes(f"idiot {between} you") == ["aimed"]
    assert matcher.outcomes("He said\nidiot") == ["insult"]
    assert matcher.outcomes("idiot, idiot you. You; idiot") == ["insult", "aimed", "insult"]


def test_held_out_labels(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored = score_toxicity(documents, labels.where(~held)).join(labels.where(held), "doc_id")
    hits = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] >= 0.7 * (hits[1, 1] + hits.get((1, 0), 0))
    assert hits.get((0, 1), 0) <= 0.03 * hits[0, 0]


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "I will kill you. " * 3000, None), (3, "I will kill you. " * 3000, None), (4, "rain", "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    scored = score_toxicity(documents, labels).orderBy("doc_id").collect()
    assert [(r.doc_id, r.predicted) for r in scored] == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    assert score_toxicity(documents.limit(0), labels.limit(0)).count() == 0
