"""Cleans a corpus for training and tokenizes it: five stages, each over all that the stage before kept.

    from corpus_pipeline import run
    run(spark, "/data/corpus")  # a folder with documents, labels and benchmark as Parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.byte_bpe import default_vocabulary, encode
from snapkeep.llm.decontamination import without_benchmarks
from snapkeep.llm.exact_dedup import without_duplicates
from snapkeep.llm.quality import good_documents
from snapkeep.llm.similarity_join import without_near_duplicates
from snapkeep.llm.texts import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, learned from the labels table."""
    return good_documents(docs, table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text."""
    return without_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near duplicates."""
    return without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_benchmarks(docs, table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of the documents that are left, as ``decode`` reads them: doc_id, n_tokens, token_ids, token_starts."""
    tokens = encode(docs, default_vocabulary())
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "token_starts")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("n-gram Jaccard join", keep_dissimilar),
    ("benchmark decontamination", keep_clean),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage; what each stage kept is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
