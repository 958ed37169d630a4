"""License notices in texts, by an exact set-similarity join with notice templates.

The lines of a text and the templates are taken as sets of words.  A line
meets a template if it holds at least ``containment`` of the template's words.
All sets are put in one order of words, the rarest in the corpus first, and
three filters leave few pairs to compare without losing any:

* prefix: the first common word of a pair stands among the first words of
  both sets, so only those are joined;
* length: a line has at least as many words as must be common;
* position: behind the common word enough words must be left on both sides.

Words outside all templates can't be common and are left out from the start,
which makes the order as short as the templates.  Everything is expressed in
DataFrame functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose words name a license wherever they stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual wordings of notices by label.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

# A word is a run of ASCII digits, ASCII letters (lower-cased) and characters beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def find_licenses(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = 0.8,
) -> DataFrame:
    """Label every text with the licenses that it names or gives notice of.

    A null text is empty.  Rows that repeat an id share the labels of their
    notices; so do rows without an id.

    Returns one row per document: the id column; ``n_words``; ``n_base``, the
    places where a phrase stands; ``first_word`` and ``last_word``, the
    smallest and largest of these places (words counted from 0, null without
    one); ``base_labels``, those of the phrases; ``labels``, those of phrases
    and notices; and ``score``: 1 for a text with a phrase, else the largest
    share of a notice that one of its lines holds, 0 for a text without
    either.  Labels are distinct, sorted and joined by commas.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = texts.select("id", words(F.col("text")).alias("words"))
    named = named.select("id", F.size("words").cast("long").alias("n_words"), _phrase_places(F.col("words"), phrases).alias("places"))
    found = notice_lines(texts, notices, containment)
    found = found.groupBy(F.col("id").alias("_id")).agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))

    joined = named.join(found, named["id"].eqNullSafe(found["_id"]), "left")
    none = F.array().cast("array<string>")
    base = F.array_sort(F.array_distinct(F.coalesce(F.col("places.label"), none)))
    labels = F.array_sort(F.array_union(base, F.coalesce("noticed", none)))
    n_base = F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long")
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        n_base.alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _phrase_places(found: Column, phrases: Mapping[str, str]) -> Column:
    """An array of ``word`` (where a phrase starts) and ``label``; null where no phrase can stand."""
    if not phrases:
        return F.lit(None).cast("array<struct<word:long,label:string>>")
    split = {tuple(phrase.split()): label for phrase, label in phrases.items()}

    def stands(phrase: tuple[str, ...], word: Column, at: Column) -> Column:
        here = word == phrase[0]
        for k, other in enumerate(phrase[1:], 1):
            here = here & (F.get(found, at + k) == other)
        return here

    def starts(phrase: tuple[str, ...], label: str) -> Column:
        place = lambda word, at: F.when(stands(phrase, word, at), F.struct(at.cast("long").alias("word"), F.lit(label).alias("label")))
        return F.filter(F.transform(found, place), lambda x: x.isNotNull())

    ends = F.array(*(F.lit(end) for end in sorted({phrase[-1] for phrase in split})))
    return F.when(F.arrays_overlap(found, ends), F.concat(*(starts(phrase, label) for phrase, label in split.items())))


def notice_lines(texts: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """All pairs of a line and a notice that it holds at least ``containment`` of.

    Takes ``id`` and ``text``; lines end at line feeds.  A notice whose common
    words are all among those of another match of the line gives way to that
    one if it has more of them or a larger share: "CC BY-NC" is no "CC BY",
    nor the other way round.

    Returns ``id``, ``place`` (the line's number from 0), ``label`` and ``share``.
    """
    spark = texts.sparkSession
    templates = spark.createDataFrame([(label, notice) for label, own in notices.items() for notice in own] or [("", "")], "label string, notice string")
    # Templates are a parameter: as many as are written down, whatever the size of the corpus.
    sets = {(r["label"], tuple(r["set"])) for r in templates.select("label", F.array_distinct(words(F.col("notice"))).alias("set")).collect() if r["set"]}
    if not sets:
        return spark.createDataFrame([], "id long, place int, label string, share double").withColumn("id", F.lit(None).cast(texts.schema["id"].dataType))
    order = _rarest_first(texts, sorted({word for _, own in sets for word in own}))
    rank = {word: k for k, word in enumerate(order)}

    prefixes = []
    for label, own in sorted(sets):
        own, needed = sorted(own, key=rank.get), math.ceil(containment * len(own) - 1e-9)
        prefixes += [(own[at], at, needed, own, label) for at in range(len(own) - needed + 1)]
    least = min(needed for _, _, needed, _, _ in prefixes)
    prefixes = spark.createDataFrame(prefixes, "word string, at int, needed int, own array<string>, label string")

    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    in_order = F.array_intersect(F.array(*(F.lit(word) for word in order)), words(F.col("line")))
    lines = lines.select("id", "place", in_order.alias("held")).where(F.size("held") >= least)
    probes = lines.select("id", "place", "held", F.posexplode(F.slice("held", F.lit(1), F.size("held") - least + 1)).alias("held_at", "word"))
    pairs = probes.join(F.broadcast(prefixes), "word").where((F.size("held") >= F.col("needed")) & (F.least(F.size("own") - F.col("at"), F.size("held") - F.col("held_at")) >= F.col("needed")))
    # A pair may meet at several words; it counts at the first.
    pairs = pairs.withColumn("common", F.array_intersect("own", "held")).where((F.col("common")[0] == F.col("word")) & (F.size("common") >= F.col("needed")))

    match = F.struct("common", "label", (F.size("common") / F.size("own")).alias("share"))
    matches = pairs.groupBy("id", "place").agg(F.collect_set(match).alias("matches"))
    better = lambda x, y: (F.size(y["common"]) > F.size(x["common"])) | (y["share"] > x["share"])
    covered = lambda x: F.exists("matches", lambda y: better(x, y) & (F.size(F.array_except(x["common"], y["common"])) == 0))
    return matches.select("id", "place", F.inline(F.filter("matches", lambda x: ~covered(x)))).select("id", "place", "label", "share")


def _rarest_first(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of the templates by the number of texts that hold them."""
    held = F.array_intersect(F.array(*(F.lit(word) for word in vocabulary)), words(F.col("text")))
    counts = {r["word"]: r["count"] for r in texts.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
