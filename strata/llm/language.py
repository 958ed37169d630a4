"""Language identification by fusing the evidence on a document.

The text's likelihood under each language comes from byte trigrams.  It is
combined, by Bayes' rule, with the language that the markup declares and with
a prior for the document's host.  Host priors are smoothed in levels: a host
with few documents follows its address suffix, and a rare suffix follows the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.staging import staged
from strata.llm.text_arrays import blocks, utf8

# Labelled texts that the trigram model is fitted on, at most.
TRAINING_TEXTS = 8000
TRIGRAMS = 1 << 16

# Neighbouring trigrams repeat each other: so many count as one observation.
TRIGRAM_OVERLAP = 4.0
# A level's counts weigh as much as the level above with so many documents.
SMOOTHING = 20.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def declared_language(html: Column) -> Column:
    """The language code that a page's markup declares, or null."""
    code = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return F.when(code != "", code)


def address_suffix(host: Column) -> Column:
    """The last label of a host name, or null."""
    suffix = F.lower(F.regexp_extract(host, r"\.([A-Za-z]{2,})\.?$", 1))
    return F.when(suffix != "", suffix)


class TrigramModel:
    """Log-likelihoods of byte trigrams in each language."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages = languages
        self.table = table

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, and whether the text has any letters."""
        data, offsets = utf8(texts)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        letters = np.zeros(len(out), bool)
        for low in range(int(offsets[0]), int(offsets[-1]), 1 << 19):
            high = min(low + (1 << 19), int(offsets[-1]))
            grams = trigrams(data[low : min(high + 2, int(offsets[-1]))])
            first, last = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, high, side="left")
            edges = np.clip(offsets[first : last + 1], low, high) - low
            some = np.concatenate([[0], np.cumsum(_IS_LETTER[_LOWER[data[low:high]]])])
            letters[first:last] |= np.diff(some[edges]) > 0
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.table[k][grams], dtype=np.float64)])
                ends = np.minimum(edges[1:], len(grams))
                out[first:last, k] += sums[ends] - sums[np.minimum(edges[:-1], ends)]
        return out / TRIGRAM_OVERLAP, letters


def trigrams(data: np.ndarray) -> np.ndarray:
    """Numbers below ``TRIGRAMS`` for each three neighbouring bytes, A-Z lower-cased."""
    x = _LOWER[data]
    if len(x) < 3:
        return np.zeros(0, np.int64)
    return (((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def fit_trigrams(documents: DataFrame, text_col: str = "text", language_col: str = "lang") -> TrigramModel:
    """Fit on at most ``TRAINING_TEXTS`` texts with a language, chosen by a hash of the text's length and language."""
    known = documents.select(F.col(text_col).alias("text"), F.lower(language_col).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    total = known.count()
    if total > TRAINING_TEXTS:
        known = known.sample(fraction=min(1.0, 1.1 * TRAINING_TEXTS / total), seed=7).limit(TRAINING_TEXTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for k, language in enumerate(batch.column("language").to_pylist()):
                own = counts.setdefault(language, np.zeros(TRIGRAMS, np.int64))
                for a in range(int(offsets[k]), int(offsets[k + 1]), 1 << 20):
                    own += np.bincount(trigrams(data[a : min(a + (1 << 20), int(offsets[k + 1]))]), minlength=TRIGRAMS)
        for language, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.record_batch([pa.array([language] * len(used)), pa.array(used), pa.array(own[used])], names=["language", "trigram", "n"])

    counted = known.mapInArrow(count, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["language"].unique())
    table = np.full((len(languages), TRIGRAMS), 0.05)
    for k, language in enumerate(languages):
        own = counted[counted["language"] == language]
        table[k, own["trigram"]] += own["n"]
    table = np.log(table / table.sum(axis=1, keepdims=True)) if languages else table
    return TrigramModel(languages, table.astype(np.float32))


def identify_languages(
    documents: DataFrame,
    model: TrigramModel,
    text_col: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add each document's most probable ``language``, its ``confidence`` and whether it is ``kept``.

    Evidence that is null, or not given, tells nothing.  A text without
    letters, null and empty ones included, is in no language: ``language`` is
    null, ``confidence`` 0, and it is rejected, as is a document whose best
    language is less probable than ``min_confidence``.  Columns of these three
    names are replaced; all others stay.
    """
    spark = documents.sparkSession
    added = ("language", "confidence", "kept")
    none = F.lit(None).cast("string")
    rows = documents.withColumns({"_declared": F.lower(none if declared is None else declared), "_suffix": none if suffix is None else suffix, "_host": none if host is None else host})
    rows = rows.drop(*(c for c in added if c not in ("_declared", "_suffix", "_host", text_col)))
    count = len(model.languages)
    shared = spark.sparkContext.broadcast(model)

    # Each document votes for the language its text alone speaks for.
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihoods, letters = shared.value.log_likelihoods(batch.column("text"))
            best = likelihoods.argmax(axis=1) if count else np.zeros(len(letters), np.int64)
            votes = pa.array(np.where(letters & (count > 0), best, -1).astype(np.int32))
            yield pa.record_batch([*(batch.column(c) for c in ("_declared", "_suffix", "_host")), votes], names=["_declared", "_suffix", "_host", "_vote"])

    votes = rows.select(F.col(text_col).alias("text"), "_declared", "_suffix", "_host").mapInArrow(vote, "_declared string, _suffix string, _host string, _vote int")
    votes = staged(votes.where("_vote >= 0").groupBy("_declared", "_suffix", "_host", "_vote").agg(F.count("*").alias("_n")), "language-votes")
    per_language = [F.coalesce(F.sum(F.when(F.col("_vote") == k, F.col("_n"))), F.lit(0)).cast("double") for k in range(count)]
    tally = F.array(*per_language) if count else F.array().cast("array<double>")

    everywhere = votes.agg(tally.alias("n")).first()["n"] or []
    shares = [(n + 1) / (sum(everywhere) + count) for n in everywhere]
    base = F.array(*map(F.lit, shares)) if count else F.array().cast("array<double>")

    def smoothed(tallies: Column, above: Column) -> Column:
        total = F.aggregate(tallies, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(tallies, above, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    suffixes = votes.where("_suffix IS NOT NULL").groupBy("_suffix").agg(smoothed(tally, base).alias("_suffix_prior"))
    hosts = votes.groupBy("_suffix", "_host").agg(tally.alias("n")).join(suffixes, "_suffix", "left")
    above = F.coalesce("_suffix_prior", base)
    prior = F.when(F.col("_host").isNull(), above).otherwise(smoothed(F.col("n"), above))
    hosts = staged(hosts.select(F.col("_suffix").alias("_s"), F.col("_host").alias("_h"), prior.alias("_prior")), "host-priors")
    # How often a declaration is made for each language: P(declared | language).
    declarations = votes.where("_declared IS NOT NULL").groupBy("_declared").agg(tally.alias("n"))
    given = F.zip_with("n", F.array(*map(F.lit, everywhere)) if count else base, lambda n, total: (n + 1) / (total + SMOOTHING))
    declarations = staged(declarations.select(F.col("_declared").alias("_d"), given.alias("_given")), "declarations")

    rows = rows.join(hosts, F.col("_suffix").eqNullSafe(F.col("_s")) & F.col("_host").eqNullSafe(F.col("_h")), "left")
    rows = rows.join(declarations, F.col("_declared") == F.col("_d"), "left").drop("_s", "_h", "_d", "_declared", "_suffix", "_host")
    kept_columns = [c for c in rows.columns if c not in ("_prior", "_given")]
    start = np.log(np.array(shares))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, None], object)
        for batch in batches:
            for a, b in blocks(utf8(batch.column(text_col))[1], 8 << 20):
                part = batch.slice(a, b - a)
                odds, letters = shared.value.log_likelihoods(part.column(text_col))
                odds = odds + np.array([start if p is None else np.log(p) for p in part.column("_prior").to_pylist()]).reshape(odds.shape)
                odds = odds + np.array([np.zeros(count) if p is None else np.log(p) for p in part.column("_given").to_pylist()]).reshape(odds.shape)
                if count:
                    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
                    odds /= odds.sum(axis=1, keepdims=True)
                    best, confidence = odds.argmax(axis=1), np.where(letters, odds.max(axis=1), 0.0)
                else:
                    best, confidence = np.zeros(len(part), np.int64), np.zeros(len(part))
                language = names[np.where(letters & (count > 0), best, count)]
                new = [pa.array(language.tolist(), pa.string()), pa.array(confidence), pa.array((confidence >= min_confidence) & letters)]
                yield pa.record_batch([*(part.column(c) for c in kept_columns), *new], names=[*kept_columns, *added])

    fields = [T.StructField(f.name, f.dataType) for f in rows.select(*kept_columns).schema]
    new_fields = [T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return rows.mapInArrow(decide, T.StructType(fields + new_fields))
