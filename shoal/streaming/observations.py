"""Continuous cleaning of current observations as new files arrive.

The source folder is read as a file stream (each new Parquet file is picked up once, tracked in
the query's checkpoint). Lookups are static tables joined to each micro-batch and the rules are
compiled into expressions, so each batch is one narrow projection. Copies of a row (equal
observation id) are dropped by streaming de-duplication, whose state lives in the checkpoint:
a restart neither loses nor repeats rows, whatever the batching.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoal.plans.cleaning import clean_current_observations
from shoal.session import output_path
from shoal.sources.catalog import SourceCatalog
from shoal.sources.schemas import FISH_COUNTS


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def start_observation_stream(spark: SparkSession, observations_path: str, lookups_dir: str,
                             target: str, checkpoint: str, key: tuple[str, ...] = ("ObsID",),
                             files_per_batch: int | None = None, available_now: bool = True):
    """Starts the stream from ``observations_path`` into the Parquet table ``target``.

    ``key`` names the columns that identify a copy (the source guarantees that rows equal in
    the observation id are copies, so the state holds one id per observation). Returns the
    StreamingQuery.
    """
    lookups = SourceCatalog(spark, lookups_dir)
    reader = spark.readStream.schema(FISH_COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(observations_path).dropDuplicates(list(key))
    cleaned = clean_current_observations(raw, lookups.species_codes, lookups.rules)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def stream_fish_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the stream over everything available in the folder's observation table and
    returns the appended table."""
    src = SourceCatalog(spark, source_dir)
    base = output_path(spark, "stream", _tag(src.root))
    target, checkpoint = f"{base}/clean_current_observations", f"{base}/_checkpoint"
    q = start_observation_stream(spark, src.stream_path("fish_counts"), source_dir, target, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(target)
