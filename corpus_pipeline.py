"""Training-data pipeline: from raw documents to packed sequences.

Quality rules, removal of shared lines, near-copy removal, mixing to target
weights, packing. Each stage takes (spark, docs, tables_dir) and works on all
that the stage before it kept; its result is written as Parquet and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from stemtally.llm.line_dedup import drop_shared_lines
from stemtally.llm.mixing import label_domains, mix
from stemtally.llm.packing import pack, tokenizer_definition
from stemtally.llm.quality_rules import keep_good
from stemtally.llm.simhash import one_of_each_group
from stemtally.llm.text import read_table
from stemtally.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_shared_lines(docs, min_chars=20, min_docs=3)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix(docs, label_domains(read_table(spark, tables_dir, "labels")))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs, tokenizer_definition())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep. What each stage
    returns is written below the session's ``spark.checkpoint.dir``."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run the pipeline")
    folder = os.path.join(shared, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
