"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, personal data gets pseudonyms,
sources are mixed to their weights, and the mix is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.llm import jobs, mixing, near_duplicates, packing, private_data, toxicity
from outletflow.llm.scratch import written
from outletflow.llm.words import unused_name

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that score under ``TOXIC``; null and empty texts score like a text without known n-grams."""
    model = jobs.fit_on_labels(docs, jobs.read_table(spark, sf_dir, "labels"))
    score = unused_name(docs, "toxic_score")
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < TOXIC).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates; texts without words are in none."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms; null and empty texts stay as they are."""
    return private_data.pseudonymise(docs, jobs.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights; documents without words stay once."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in sequences of 1024 tokens, as pieces with their token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", hide_private_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again before the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
