"""The operators applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat,
    decontamination,
    embeddings,
    language_model,
    line_dedup,
    mixing,
    secrets,
    shingle_join,
    token_alignment,
    toxicity,
    url_model,
    vector_search,
)
from tessera.llm.tables import file_row
from tessera.llm.words import word_count
from tessera.session import fresh_dir
from tessera.sources.tables import load_table

URL_RULES = (
    url_model.UrlRule("allow", "org", "/"),
    url_model.UrlRule("block", "example.org", "/es/"),
    url_model.UrlRule("block", "example.org", "/en/1"),
    url_model.UrlRule("allow", "com", "/fr/"),
    url_model.UrlRule("block", "com", "/de/"),
)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, by the checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and spans of secrets, with a digest of the spans of the three base kinds."""
    docs = load_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secrets.scan_versions(docs, fresh_dir(spark, "secret-ledger"))
    base = F.filter("found", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))


def perspective_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once per participant."""
    return chat.rotate_perspectives(load_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL."""
    return url_model.filter_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out of training."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    labels = load_table(spark, data_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    model = toxicity.train(toxicity.with_labels(docs, labels))
    return toxicity.score_texts(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label, with the smallest id of each group kept."""
    return embeddings.near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, exactly or nearly."""
    return decontamination.find_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def shingle_join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 85 % or more."""
    return shingle_join.near_duplicates(load_table(spark, data_dir, "documents"), n=4, percent=85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = load_table(spark, data_dir, "documents")
    return line_dedup.drop_repeated_lines(docs.select("doc_id", "text"), row=file_row(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document; a tenth of the documents is held out of training."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("learned", fold(F.col("doc_id"), 10) != 0)
    scores = language_model.score_documents(docs)
    return scores.withColumn("held_out", fold(F.col("doc_id"), 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_products(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens under a byte-level and a piece tokenizer, and how they meet."""
    return token_alignment.align_tokenizers(load_table(spark, data_dir, "documents"))
