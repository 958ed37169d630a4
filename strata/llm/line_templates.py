"""Dropping boilerplate lines that recur across documents in varying form.

Lines are parsed like log messages, by a tree of fixed depth: a leaf holds the
lines with the same number of tokens and the same leading tokens, tokens with
digits counting as variable fields.  In leaves with enough documents, further
positions at which the lines differ become variable too, if most of the line
stays fixed.  A template that recurs in enough documents is boilerplate, if
these are texts of their own and not copies of one text.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

LEADING_TOKENS = 3
FIELD = "*"

# A position is fixed if so many of a leaf's documents agree on its token, and
# a leaf has a template of its own if so many of its positions are fixed.
FIXED_TOKEN = 0.9
FIXED_POSITIONS = 0.6

# Documents are near copies if they agree in so many of the samples that are
# taken of their pairs of neighbouring words.
SAMPLES = 32
COPY_SAMPLES = 0.65


def drop_recurring_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_tokens: int = 3
) -> DataFrame:
    """Remove every line whose template recurs in ``min_documents`` documents that are no near copies of each other.

    Lines end at line feeds, tokens at spaces; shorter lines than ``min_tokens`` tokens stay.
    A group of near copies counts as one document, so what only copies share stays.
    A document that is left without lines has an empty text, a null text stays
    null, and rows that repeat an id are cut alike.  Columns stay as they are;
    ``n_dropped_lines`` is added.
    """
    dropped = recurring_lines(documents, id_col, text_col, min_documents, min_tokens)
    dropped = dropped.groupBy("_id").agg(F.collect_set("_place").alias("_dropped"))
    # Columns of the documents are kept apart from those needed here, whatever their names.
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    joined = rows.join(dropped, F.col("row")[id_col].cast("long") == F.col("_id"), "left")
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("_dropped", place))
    cut = F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns if c != "n_dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped_lines"))


def recurring_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_tokens: int = 3) -> DataFrame:
    """The boilerplate lines as rows of ``_id`` and ``_place`` (the line's number from 0)."""
    texts = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    lines = texts.select("_id", F.posexplode(F.split("_text", "\n")).alias("_place", "line"))
    line = F.trim("line")
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"\S*[0-9]\S*", FIELD)).otherwise(line)
    lines = lines.select("_id", "_place", F.split(masked, " ").alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS))
    lines = lines.withColumns({"leaf": leaf, "template": F.xxhash64("tokens"), "short": F.size("tokens") < min_tokens})

    places = staged(lines.select("_id", "_place", "leaf", "template", "short"), "lines")
    widened = _widened_templates(lines, places.where("NOT short"), min_documents)
    places = places.join(widened, ["leaf", "template"], "left").withColumn("key", F.when(F.col("wide"), F.col("leaf")).otherwise(F.col("template")))

    holding = staged(places.where("NOT short").select("_id", "key").distinct(), "document-templates")
    frequent = holding.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("key")
    holding = staged(holding.join(frequent, "key", "left_semi"), "frequent-templates")
    boilerplate = holding.join(near_copies(lines), "_id", "left_anti").groupBy("key").agg(F.count("*").alias("n"))
    boilerplate = staged(boilerplate.where(F.col("n") >= min_documents).select("key"), "boilerplate")
    return places.where("NOT short").join(boilerplate, "key", "left_semi").select("_id", "_place")


def near_copies(lines: DataFrame) -> DataFrame:
    """The ids (``_id``) of documents that are near copies of one with a smaller id.

    Takes ``_id`` and the ``tokens`` of each line.  Hashes of neighbouring
    tokens are dealt into ``SAMPLES`` bins, and the smallest of each bin is a
    sample of the document.  Every sample names the first document that has it
    too; one named by most samples is the original.
    """
    pairs = F.zip_with("tokens", F.slice("tokens", F.lit(2), F.size("tokens")), lambda a, b: F.xxhash64(a, b))
    hashes = lines.select("_id", F.explode(pairs).alias("hash"))
    samples = hashes.groupBy("_id", F.pmod("hash", F.lit(SAMPLES)).alias("bin")).agg(F.min("hash").alias("hash"))
    samples = staged(samples.select("_id", "hash"), "document-samples")
    first = samples.groupBy("hash").agg(F.min("_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    named = samples.join(first, "hash", "left").groupBy("_id", "first").agg(F.count("*").alias("n"))
    agreed = F.max(F.when(F.col("first") < F.col("_id"), F.col("n"))) >= COPY_SAMPLES * F.sum("n")
    return named.groupBy("_id").agg(agreed.alias("copy")).where("copy").select("_id")


def _widened_templates(lines: DataFrame, places: DataFrame, min_documents: int) -> DataFrame:
    """Templates (``leaf``, ``template``) that the wider template of their leaf covers."""
    counted = places.groupBy("leaf", "template").agg(F.count("*").alias("n"))
    crowded = counted.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("templates"))
    crowded = staged(crowded.where((F.col("n") >= min_documents) & (F.col("templates") > 1)).select("leaf"), "crowded-leaves")
    distinct = lines.join(crowded, "leaf", "left_semi").groupBy("leaf", "template").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n"))
    distinct = staged(distinct, "leaf-templates")

    tokens = distinct.select("leaf", "n", F.posexplode("tokens").alias("position", "token"))
    tokens = tokens.groupBy("leaf", "position", "token").agg(F.sum("n").alias("n"))
    top = F.max(F.struct("n", "token"))
    positions = tokens.groupBy("leaf", "position").agg(top.alias("top"), F.sum("n").alias("all"))
    token = F.when(F.col("top.n") >= FIXED_TOKEN * F.col("all"), F.col("top.token")).otherwise(FIELD)
    positions = positions.select("leaf", F.struct("position", token.alias("token")).alias("item"))
    wide = positions.groupBy("leaf").agg(F.transform(F.array_sort(F.collect_list("item")), lambda x: x["token"]).alias("pattern"))
    fixed = F.size(F.filter("pattern", lambda x: x != FIELD))
    wide = wide.where(fixed >= FIXED_POSITIONS * F.size("pattern"))
    covered = F.forall(F.zip_with("tokens", "pattern", lambda token, fixed_token: (fixed_token == FIELD) | (token == fixed_token)), lambda x: x)
    return staged(distinct.join(wide, "leaf").where(covered).select("leaf", "template", F.lit(True).alias("wide")), "wide-templates")
