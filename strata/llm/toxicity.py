"""Toxicity of texts from clauses that a weighted pattern grammar matches.

The grammar reads a clause as a row of word classes and passes it through
finite-state transducers, each rewriting what the one before it gave:

* insults: words that begin with a stem learned from labelled texts;
* threats: a verb of harm followed by the person addressed;
* negation: an insult or threat shortly behind a negation is denied;
* reported speech: one behind a verb of saying is reported;
* targets: an insult in a clause that addresses someone is aimed.

Each outcome has its own weight, learned from the same labels, so a denied or
reported insult counts for as much as it does in labelled texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

# Labelled texts that the grammar is learned from, at most.
TRAINING_TEXTS = 12_000

STEM_LENGTHS = (4, 5, 6, 7, 8)

# Function words of English, German, French and Spanish by class.
WORD_CLASSES = {
    "harm": "kill hurt beat destroy shoot stab töten umbringen schlagen tuer frapper matar golpear",
    "person": "you your yourself him her them du dich dir euch sie tu toi te vous tú ti usted ustedes",
    "not": "not never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    "says": "said says wrote called claimed reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
_CLASS_OF = {word: name for name, words in WORD_CLASSES.items() for word in words.split()}

# Words between a negation, or a verb of harm, and what it governs.
REACH = 3

OUTCOMES = ("insult", "aimed", "threat", "denied", "reported")
# What each outcome's weight is drawn to while few labelled texts show it: texts that are toxic and that are not.
PRIOR_TEXTS = {"insult": (2.0, 1.0), "aimed": (2.0, 1.0), "threat": (2.0, 1.0), "denied": (1.0, 1.0), "reported": (1.0, 1.0)}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?]+(?:\s|$)|\n")


@dataclass
class Grammar:
    """What is learned: stems of insults, the weight of each outcome, and the log odds of texts in general and without a match."""

    stems: list[str] = field(default_factory=list)
    weights: dict[str, float] = field(default_factory=dict)
    general: float = -2.0
    unmatched: float = -4.0

    def log_odds(self, outcomes: list[str]) -> float:
        return self.general + sum(self.weights[x] for x in outcomes) if outcomes else self.unmatched


def score_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", threshold: float = 0.7
) -> DataFrame:
    """Score whole texts by a grammar learned from ``labels`` (the id column and a 0/1 label).

    At most ``TRAINING_TEXTS`` labelled texts are read for learning; rows with
    a null label are left out.  Only the text enters a score.  Null and empty
    texts score as texts without a match.  Without usable labels every score
    rests on the built-in word classes.

    Returns one row per document: the id column, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on, else 0).
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1) AND id IS NOT NULL")
    chosen = chosen.orderBy(F.xxhash64("id"), "label").limit(TRAINING_TEXTS)
    labelled = staged(texts.join(F.broadcast(chosen), "id").select("text", "label"), "labelled")
    grammar = learn_grammar(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(grammar.stems)
        for batch in batches:
            odds = np.array([grammar.log_odds(matcher.outcomes(text.as_py() or "")) for text in batch.column("text")], float)
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            columns = [batch.column("id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.record_batch(columns, names=["id", "score", "predicted"])

    return texts.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_col)


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Learn stems and weights from rows of ``text`` and ``label``."""
    totals = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    stems = _learn_stems(labelled, toxic, clean)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = ClauseMatcher(stems), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                found.update((kind, label) for kind in set(matcher.outcomes(text.as_py() or "")) or {"none"})
        yield _counts(found)

    seen = labelled.mapInArrow(count, "item string, toxic long, clean long").groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen = {r["item"]: (r["toxic"], r["clean"]) for r in seen.collect()}
    weights = {}
    for kind in OUTCOMES:
        (a, b), (x, y) = PRIOR_TEXTS[kind], seen.get(kind, (0, 0))
        weights[kind] = math.log((x + a) / (toxic + a + b)) - math.log((y + b) / (clean + a + b)) if toxic and clean else math.log(9 * a / b)
    if not toxic or not clean:
        return Grammar(stems, weights)
    x, y = seen.get("none", (0, 0))
    return Grammar(stems, weights, math.log(toxic / clean), math.log((x + 0.5) / (y + 1)))


def _learn_stems(labelled: DataFrame, toxic: int, clean: int) -> list[str]:
    """Beginnings of words that toxic texts hold far more often than chance allows.

    A stem must also stand behind many different words in toxic texts, so that
    copies of one text don't make its rare words look like insults.
    """
    if not toxic or not clean:
        return []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts: set[tuple[str, int]] = set()
        found: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                words = _WORD.findall((text.as_py() or "").lower())
                found.update((stem, label) for stem in {w[:n] for w in set(words) for n in STEM_LENGTHS if len(w) >= n})
                if label:
                    places = set(zip(words[1:], map(zlib.crc32, map(str.encode, words)), strict=False))
                    contexts |= {(w[:n], before) for w, before in places for n in STEM_LENGTHS if len(w) >= n}
        counts = _counts(found)
        yield counts.append_column("before", pa.nulls(counts.num_rows, pa.int64()))
        none = pa.nulls(len(contexts), pa.int64())
        stems = pa.array([stem for stem, _ in contexts], pa.string())
        yield pa.record_batch([stems, none, none, pa.array([x for _, x in contexts], pa.int64())], names=["item", "toxic", "clean", "before"])

    counted = labelled.mapInArrow(count, "item string, toxic long, clean long, before long").groupBy("item")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_distinct("before").alias("contexts"))
    # A stem in t toxic texts only would be there by chance with share ** t.
    share = toxic / (toxic + clean)
    support = max(3, math.ceil(math.log(1e7) / -math.log(share)))
    odds = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    strong = counted.where((F.least("toxic", "contexts") >= support) & (odds >= 60))
    # No more than the words of the labelled sample.
    stems: list[str] = []
    for stem in sorted((r["item"] for r in strong.collect()), key=lambda s: (len(s), s)):
        if not stem.startswith(tuple(stems)):
            stems.append(stem)
    return stems


def _counts(found: Counter) -> pa.RecordBatch:
    items = sorted({item for item, _ in found})
    columns = [pa.array(items, pa.string()), *(pa.array([found[item, label] for item in items], pa.int64()) for label in (1, 0))]
    return pa.record_batch(columns, names=["item", "toxic", "clean"])


class ClauseMatcher:
    """Finds the clauses that hold an insult or a verb of harm, and what the grammar makes of them."""

    def __init__(self, stems: list[str]):
        import ahocorasick

        self._stems = tuple(stems)
        self._automaton = ahocorasick.Automaton()
        for stem in stems:
            self._automaton.add_word(stem, len(stem))
        for word in WORD_CLASSES["harm"].split():
            self._automaton.add_word(word, len(word))
        self._automaton.make_automaton()

    def outcomes(self, text: str) -> list[str]:
        text = text.lower()
        found: list[str] = []
        ends = _CLAUSE_END.finditer(text)
        start, end, done = 0, 0, False  # the clause at hand, and whether it has been read
        for last, length in self._automaton.iter(text):
            first = last - length + 1
            while end <= first:
                start, done = end, False
                end = next((m.end() for m in ends), len(text) + 1)
            if not done and not (first and text[first - 1].isalpha()):
                found += self._read(_WORD.findall(text[start:end]))
                done = True
        return found

    def _read(self, words: list[str]) -> list[str]:
        symbols = ["insult" if self._stems and w.startswith(self._stems) else _CLASS_OF.get(w, "word") for w in words]
        for rewrite in (threats, negation, reported_speech, targets):
            symbols = rewrite(symbols)
        return [s for s in symbols if s in OUTCOMES]


def threats(symbols: list[str]) -> list[str]:
    """``harm`` with a ``person`` within reach behind it gives a ``threat`` at the person."""
    out, left = [], 0
    for symbol in symbols:
        if symbol == "person" and left:
            out += ["threat"]
            left = 0
        out.append("word" if symbol == "harm" else symbol)
        left = REACH if symbol == "harm" else max(0, left - 1)
    return out


def negation(symbols: list[str]) -> list[str]:
    """An ``insult`` or ``threat`` within reach behind ``not`` is ``denied``."""
    out, left = [], 0
    for symbol in symbols:
        out.append("denied" if left and symbol in ("insult", "threat") else symbol)
        left = REACH if symbol == "not" else max(0, left - 1)
    return out


def reported_speech(symbols: list[str]) -> list[str]:
    """An ``insult`` or ``threat`` behind ``says`` in the same clause is ``reported``."""
    out, reporting = [], False
    for symbol in symbols:
        out.append("reported" if reporting and symbol in ("insult", "threat") else symbol)
        reporting |= symbol == "says"
    return out


def targets(symbols: list[str]) -> list[str]:
    """An ``insult`` in a clause with a ``person`` is ``aimed``."""
    return ["aimed" if s == "insult" else s for s in symbols] if "person" in symbols else symbols
