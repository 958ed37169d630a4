"""Language identification on labels it has not seen, and the weight of other evidence."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm.language import address_suffix, declared_language, fit_trigrams, identify_languages


def test_held_out_accuracy(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_trigrams(documents.where(~held))
    out = identify_languages(documents.where(held), model, host=F.col("source"))
    assert out.columns == [*documents.columns, "language", "confidence", "kept"]
    right, kept, total = out.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("kept").cast("int")), F.count("*")).first()
    assert total == documents.where(held).count()
    assert right >= 0.97 and kept >= 0.99


def test_other_evidence_decides_short_texts(spark):
    texts = [("the rain and the wind over the hills", "en"), ("der regen und der wind und die berge", "de")] * 20
    model = fit_trigrams(spark.createDataFrame(texts, "text string, lang string"))
    pages = [(f"{k}.example.de", '<HTML class=a lang="de-AT">', texts[1][0], "x") for k in range(40)]
    pages += [(f"{k}.example.com", "<html lang=en>", texts[0][0], "x") for k in range(40)]
    pages += [("new.example.de", '<html lang="de">', "in", "x"), ("new.example.com", "<html lang='en'>", "in", "x")]
    pages += [(None, None, None, None), ("a.b", "", "", "x"), ("a.b", "", "12 !?", "x"), ("1.example.de", "", "der " * 100_000, "x")]
    frame = spark.createDataFrame(pages, "host string, html string, text string, language string")
    out = identify_languages(frame, model, declared=declared_language(F.col("html")), host=F.col("host"), suffix=address_suffix(F.col("host")))
    got = {(r.host, (r.text or "")[:5]): (r.language, r.kept) for r in out.collect()}
    assert got["new.example.de", "in"] == ("de", True)
    assert got["new.example.com", "in"] == ("en", True)
    assert got[None, ""] == got["a.b", ""] == got["a.b", "12 !?"] == (None, False)
    assert got["1.example.de", "der d"] == ("de", True)
    assert identify_languages(frame.limit(0), model).count() == 0
    assert identify_languages(frame, fit_trigrams(frame.select("text", F.lit(None).cast("string").alias("lang")))).where("kept").count() == 0
