"""Runnable jobs over the tables ``documents``, ``labels`` and ``embeddings``.

Each takes (spark, tables_dir), applies one operator to a whole table and
returns one row per document, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemtally.llm import quality_rules
from stemtally.llm.embedding_dedup import embedding_groups
from stemtally.llm.language_crf import predict_language
from stemtally.llm.language_model import score_documents
from stemtally.llm.line_dedup import drop_shared_lines
from stemtally.llm.mixing import label_domains, mixing_rates
from stemtally.llm.packing import pack, tokenizer_definition
from stemtally.llm.rule_ensemble import score_quality
from stemtally.llm.secrets import find_secrets
from stemtally.llm.simhash import simhash_groups
from stemtally.llm.text import bucket, read_table
from stemtally.llm.token_alignment import alignment_statistics
from stemtally.llm.token_counts import token_counts


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the
    fixed and the adaptive quality rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many of them go because other documents share
    them, and the SHA-256 of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    lines = docs.withColumn("n_lines", n_lines.cast("long"))
    return drop_shared_lines(lines, min_chars=20, min_docs=3, count_as="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it is in."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, with how many look live."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_definition())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four
    fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_quality(docs, labels, bucket(F.col("doc_id"), 5) == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    return predict_language(read_table(spark, tables_dir, "documents"), bucket(F.col("doc_id"), 4) == 2)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of each embedding at a cosine of 0.9 or more."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document, by word counts and by the language
    model, learned from four fifths of the documents."""
    return score_documents(read_table(spark, tables_dir, "documents"), bucket(F.col("doc_id"), 5) == 1)


def domain_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be used so that clean, poor and toxic text
    get their target shares."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return mixing_rates(docs, label_domains(labels))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of each document, and whether they exceed 512 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_definition(tokenizer_file("byte_bpe_50k.json")))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment_statistics(
        read_table(spark, tables_dir, "documents"), tokenizer_definition(tokenizer_file("byte_bpe_50k.json")), model
    )
