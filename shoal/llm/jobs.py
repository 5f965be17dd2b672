"""The corpus jobs, each over a whole source table: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark``.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shoal
from shoal.llm.archive import archived_pages
from shoal.llm.automaton import encoding_digests
from shoal.llm.centroids import cluster_vectors
from shoal.llm.decontamination import covered_words, item_occurrences
from shoal.llm.extraction import extract_main_text
from shoal.llm.manifest import folded_root, row_digest, witnessed
from shoal.llm.near_vectors import near_duplicate_vectors
from shoal.llm.nearest import nearest_neighbours
from shoal.llm.ngram_join import similar_documents
from shoal.llm.packing import pack_documents
from shoal.llm.staging import staged
from shoal.llm.surrogates import replace_private_data
from shoal.llm.token_counts import count_tokens
from shoal.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, toxicity_score
from shoal.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table. Python workers on this machine are told where the package lies."""
    environment, root = spark.sparkContext.environment, str(Path(shoal.__file__).parents[1])
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [root, environment.get("PYTHONPATH")]))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _key_of_this_process() -> str:
    return secrets.token_hex(32)


def surrogate_key() -> str:
    """The secret that ``SHOAL_SURROGATE_KEY`` holds. Without one, a key is drawn and forgotten with
    the process: surrogates can't be undone then, and differ from run to run."""
    return os.environ.get("SHOAL_SURROGATE_KEY") or _key_of_this_process()


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER),
                          capacity=4096, end_id=1)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, source_dir, "pages"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page archived and read back: payload size and digest, and which record it revisits."""
    return archived_pages(table(spark, source_dir, "pages"), scratch_path(spark, "archive"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(table(spark, source_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), 512)


def private_data_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and credentials."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return replace_private_data(docs, surrogate_key())


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return similar_documents(table(spark, source_dir, "documents"), words=4, percent=85)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model has seen."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    labels = table(spark, source_dir, "labels")
    return fit_toxicity(labelled_sample(table(spark, source_dir, "documents"), labels,
                                        ~held_out(labels["doc_id"])))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; a model fitted on three quarters of the labels."""
    docs, model = table(spark, source_dir, "documents"), toxicity_model(spark, source_dir)
    return (docs.select("doc_id", F.coalesce(held_out(docs["doc_id"]), F.lit(False)).alias("held_out"),
                        toxicity_score(model, docs["text"]).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_duplicate_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9."""
    return near_duplicate_vectors(table(spark, source_dir, "embeddings"), 0.9)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that these decode to."""
    return encoding_digests(table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof under one digest of all documents, with one tree per language.

    As a drill, every seventh document or so is presented with a changed ``n_chars``; its proof must
    fail, unless there is no ``n_chars`` to change.
    """
    docs = table(spark, source_dir, "documents")
    text, n_chars = docs["text"], docs["n_chars"]
    changed = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 0, F.lit(False))
    key = [docs["doc_id"], docs["source"], docs["lang"]]
    leaves = staged(docs.select(
        docs["lang"].alias("tree"), docs["doc_id"].alias("id"), row_digest(*key, n_chars, text).alias("leaf"),
        F.when(changed, row_digest(*key, n_chars.cast("decimal(20,0)") + 1, text)).alias("changed")), "leaves")
    subroot = folded_root(F.coalesce("changed", "leaf"), "place", "size", "witness")
    return (witnessed(leaves)
            .withColumn("folded_root", folded_root(subroot, "number", "trees", "tree_witness"))
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                    F.sha2(F.lower(F.hex(F.concat("witness", "tree_witness"))), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 64-dimensional vectors in 40 clusters after five rounds, from starting points drawn by a
    hash of their ids."""
    vectors = table(spark, source_dir, "embeddings")
    order = F.sha2(F.concat(F.lit("2:"), vectors["vec_id"].cast("string")), 256)
    return cluster_vectors(vectors, order, clusters=40, rounds=5, dimensions=64)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item has too."""
    found = item_occurrences(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
