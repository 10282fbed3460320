"""Jobs over the tables of a folder: each reads them, applies one operator and returns a compact result."""

from __future__ import annotations

import secrets
from functools import cache
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.llm import (
    hard_negatives, language, mixing, near_duplicates, nearest_vectors, packing, page_text, periodic_runs, private_data, quality, repeated_passages, top_products, toxicity,
)

KEY_SETTING = "outletflow.pseudonym.key"
MAX_LABELLED = 20_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key that the session names in ``KEY_SETTING``; without one, a random key that this process keeps.

    Who has the key can reverse the pseudonyms.  Runs share pseudonyms only if they share the key."""
    setting = spark.conf.get(KEY_SETTING, None)
    return blake2b(setting.encode()).digest() if setting else _random_key()


@cache
def _random_key() -> bytes:
    return secrets.token_bytes(64)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> toxicity.ToxicityModel:
    """The toxicity model of the documents with a label, from a sample of about ``max_labelled`` of them."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = max_labelled / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; 0.3 and more is rejected."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    docs = read_table(spark, tables_dir, "documents")
    learned = language.learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs, learned)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "margin", "confident")


def filter_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, the fixed rules and the adaptive verdict for every document."""
    found = quality.adaptive_quality(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150% of all words takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in it, and their number."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return private_data.pseudonymise(docs, pseudonym_key(spark), count="n_hidden")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_pages(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def classify_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", (F.col("row") == F.col("class_row")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the windows of 20 words that come earlier in the corpus, as counts and a digest."""
    left = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def search_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest whole-number inner product for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def describe_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, its longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("listed"))
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
