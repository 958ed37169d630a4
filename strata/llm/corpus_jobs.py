"""The corpus operators applied to the tables of a corpus folder.

A folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``embeddings.parquet`` (vec_id, embedding), ``pages.parquet`` (page_id, url,
html), ``benchmark.parquet`` (item_id, text) and ``labels.parquet`` (doc_id,
toxic).  Each function takes the session and the folder and reads the whole
table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.centroids import cluster_vectors
from strata.llm.decontamination import contaminated_documents
from strata.llm.language import TrigramModel, fit_trigrams, identify_languages
from strata.llm.license_notices import find_licenses
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.page_text import extract_page_texts
from strata.llm.repeated_passages import drop_repeated_passages
from strata.llm.similar_vectors import similar_vector_groups
from strata.llm.token_store import token_index, write_token_files
from strata.llm.toxicity import score_toxicity
from strata.llm.word_tokens import token_counts
from strata.session import new_run_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1


def read_vocabulary(folder: str | None = None) -> bytes:
    """The tokenizer file of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{corpus_dir}/documents.parquet"), words=3, percent=85)


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens, near copies in different ones."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return pack_texts(documents, clusters=near_copy_clusters(documents))


def near_copy_clusters(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of documents whose sets of five-word shingles are 80 % alike, in any case of letters.

    Texts without words are in no cluster.
    """
    groups = near_duplicate_groups(documents.select("doc_id", F.lower("text").alias("text")), words=5, percent=80)
    return groups.where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("cluster"))


def pack_texts(documents: DataFrame, vocabulary: bytes | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """Pack texts by their number of tokens, with an end token each.

    ``clusters`` names the documents to keep apart.  Those it leaves out, or
    all without it, are kept apart from copies that differ in case only.
    """
    counted = token_counts(documents, vocabulary or read_vocabulary(), keep=["source"])
    cluster = F.col("content")
    if clusters is not None:
        counted = counted.join(clusters.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left")
        cluster = F.coalesce("cluster", "content")
    return pack_documents(counted.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"), "source", cluster.alias("cluster")))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document, from its text and what is usual for its source."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    found = source_languages(documents, fit_trigrams(documents))
    return found.select("doc_id", "language", "confidence", "kept")


def source_languages(documents: DataFrame, model: TrigramModel) -> DataFrame:
    return identify_languages(documents, model, host=F.col("source"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return contaminated_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet"), spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))


def documents_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(spark.read.parquet(f"{corpus_dir}/documents.parquet")).select("doc_id", "text", "n_dropped_lines")


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return similar_vector_groups(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), threshold=0.95)


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The toxicity of every document, with a third of the labels held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scored = score_toxicity(spark.read.parquet(f"{corpus_dir}/documents.parquet"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token files and list where each lies in them, as read back."""
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{corpus_dir}/documents.parquet"), path, read_vocabulary(), END_ID)
    return token_index(spark, path)


def documents_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without 100-byte passages that occur earlier."""
    return drop_repeated_passages(spark.read.parquet(f"{corpus_dir}/documents.parquet"), length=100).drop("kept")


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_page_texts(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Eight clusters of embeddings after ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), clusters=8, rounds=10)


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The licenses that every document names or gives notice of."""
    return find_licenses(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
