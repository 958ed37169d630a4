"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the corpus folder, and returns a DataFrame; ``run`` writes it as Parquet to
the session's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus_jobs import pack_texts, source_languages
from strata.llm.decontamination import drop_contaminated
from strata.llm.language import fit_trigrams
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return source_languages(docs, fit_trigrams(docs)).where("kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut lines that recur across documents, and count the characters that are left."""
    cut = drop_recurring_lines(docs)
    changed = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are 80 % alike."""
    return drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, corpus_dir), name)
    return docs
