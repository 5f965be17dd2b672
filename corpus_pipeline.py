"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns documents with the same
columns; the last one returns packed sequences. Stages are written as Parquet in between, so a
lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.jobs import (TOXIC_FROM, WORD_TOKENIZER, surrogate_key, tokenizer_file,
                            toxicity_model)
from shoal.llm.ngram_join import one_per_group
from shoal.llm.packing import pack_documents
from shoal.llm.staging import free_name, staged
from shoal.llm.surrogates import replace_private_data
from shoal.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    model = toxicity_model(spark, source_dir)
    score = free_name(docs, "score")
    return (docs.withColumn(score, toxicity_score(model, docs["text"]))
            .where(F.col(score) < TOXIC_FROM).drop(score))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its 5-word shingles."""
    return one_per_group(docs, words=5, percent=80)


def replace_private(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and credentials."""
    count = free_name(docs, "n_replaced")
    return replace_private_data(docs, surrogate_key(), count_column=count).drop(count)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' places in sequences of 4096 tokens. The processes run other stages too, so
    they remember less here than packing alone would, and nothing after a task."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), capacity=4096, end_id=1,
                          remembered_runs=100_000, keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table on."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
