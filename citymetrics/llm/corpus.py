"""Queries that apply the training-data operators to the stored tables.

Each takes the session and the folder that holds the tables and works on every
row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citymetrics.llm import byte_bpe, mixture, near_copies, near_vectors, quality_model, quality_rules, repeated_passages, secret_scan, text_likelihood, token_alignment, toxicity

#: One document in this many, by the checksum of its id, is held out of the classifiers' labels.
HELD_OUT_LABELS = 5
#: Documents whose id's checksum leaves this remainder by this divisor teach the language model nothing.
HELD_OUT_LIKELIHOOD = (7, 2)
#: Score from which a document is predicted to be good.
GOOD_SCORE = 0.3
#: Score from which a document is predicted to be toxic.
TOXIC_SCORE = 0.5


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans and a digest of those that need no context."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir).select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])

    def count(kind: str) -> Column:
        return (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.STRONG))
    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    verdicts = quality_rules.document_verdicts(_documents(spark, tables_dir))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *[f"stats.{c}" for c in counts], F.col("failed").alias("base_failed"), F.col("passed").alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_copies.group_near_copies(_documents(spark, tables_dir), shingle_words=3, least_overlap=85)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near duplicates' number and group."""
    return near_vectors.group_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw a fifth of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_LABELS == 0
    model = quality_model.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw a fifth of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_LABELS == 0
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood under models that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_LIKELIHOOD[0] == HELD_OUT_LIKELIHOOD[1]
    scored = text_likelihood.score_documents(_documents(spark, tables_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = repeated_passages.remove_repeats(_documents(spark, tables_dir))
    return left.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size, in random order."""
    return mixture.mix(_documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count, digest of the ids, digest of the decoded text."""
    ranks_path = ranks_path or default_ranks()
    tokens = byte_bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), ranks_path)
    digests = tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    return byte_bpe.decode(digests, ranks_path).withColumn("text", F.sha2("text", 256)).withColumnRenamed("text", "decoded_sha256")


def token_alignments(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How two vocabularies cut every document: tokens, common groups, and how usual the overlaps are in the corpus."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_documents(spark, tables_dir).select("doc_id", "text"), *files)
    counted = aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        # Neighbouring ends of either side bound one link, and only the ends of groups are shared.
        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.when(F.col("n_groups") > 0, F.sha2("alignment", 256)).otherwise("").alias("groups_sha256"),
        "links",
    )
    return token_alignment.weigh_links(counted)
