"""Merging newly keyed surveys into the published survey table instead of rebuilding it.

The target is Parquet in hash buckets of ``survey_id``. Each micro-batch is cleaned like the
published table, reduced to the latest entry per survey, and merged only into the buckets it
touches. A merge writes these buckets to a folder of its own, then a new listing that says which
folder holds each bucket. Readers follow the newest complete listing, so a merge that stops halfway
leaves the table as it was, and replaying its batch finishes the work. Replays change nothing.
Folders that no listing names any more are left for the owner of the table to clear.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.plans.cleaning import clean_current_surveys
from shoal.plans.release import SURVEY_COLUMNS, Release, publish_surveys
from shoal.session import output_path, path_exists
from shoal.sources.catalog import SourceCatalog
from shoal.sources.schemas import SNORKEL_SURVEYS

BUCKETS = 64


def _bucket(col: str = "survey_id", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def latest_per_survey(df: DataFrame) -> DataFrame:
    """One row per survey_id: the one with the latest EnteredAt (ties broken by the values)."""
    cols = [c for c in df.columns if c not in ("survey_id", "EnteredAt")]
    best = F.max(F.struct("EnteredAt", *cols))
    return (df.groupBy("survey_id").agg(best.alias("__b"))
            .select("survey_id", *[F.col(f"__b.{c}").alias(c) for c in ["EnteredAt", *cols]]))


def merge_batch(batch: DataFrame, target: str, lookups: SourceCatalog,
                buckets: int = BUCKETS) -> None:
    """Merges one batch of raw current surveys into the bucketed target table."""
    spark = batch.sparkSession
    shaped = publish_surveys_with_entry(batch, lookups)
    incoming = latest_per_survey(shaped).withColumn("bucket", _bucket(buckets=buckets))
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    held = bucket_folders(spark, target)
    merged = incoming.drop("bucket")
    existing = [held[b] for b in touched if b in held]
    if existing:
        merged = spark.read.schema(merged.schema).parquet(*existing).unionByName(merged)
    version = f"{target}/merge-{uuid.uuid4().hex}"
    (latest_per_survey(merged).withColumn("bucket", _bucket(buckets=buckets))
     .write.partitionBy("bucket").parquet(version))
    list_buckets(spark, target, held | {b: f"{version}/bucket={b}" for b in touched})


def _listings(spark: SparkSession, target: str) -> list[int]:
    """Numbers of all listings begun, ascending."""
    folder = f"{target}/listings"
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getName()) for f in files.listStatus(path))


def bucket_folders(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder of every bucket, by the newest listing that was written to its end."""
    for number in reversed(_listings(spark, target)):
        path = f"{target}/listings/{number}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return {r.bucket: r.folder for r in spark.read.parquet(path).collect()}
    return {}


def list_buckets(spark: SparkSession, target: str, folders: dict[int, str]) -> None:
    number = max(_listings(spark, target), default=0) + 1
    (spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1)
     .write.parquet(f"{target}/listings/{number}"))


def merged_surveys(spark: SparkSession, target: str) -> DataFrame | None:
    """The table as of its last complete merge; None before the first one."""
    folders = bucket_folders(spark, target)
    return spark.read.parquet(*folders.values()).select(*SURVEY_COLUMNS) if folders else None


def publish_surveys_with_entry(batch: DataFrame, lookups: SourceCatalog) -> DataFrame:
    """Cleans the latest dated row of each survey as the published table does, with its EnteredAt.
    Undated rows aren't published, so they don't replace anything, in this batch or in another."""
    columns = [c for c in batch.columns if c != "EnteredAt"]
    batch = (batch.where(F.col("Date").isNotNull()).groupBy(F.col("SurveyID").alias("__sid"))
             .agg(F.max(F.struct("EnteredAt", *columns)).alias("__latest")).select("__latest.*"))
    cleaned = clean_current_surveys(batch, lookups.rules)
    entered = batch.select(F.col("SurveyID").alias("__sid"), "EnteredAt")
    empty_early = cleaned.limit(0).select(
        "survey_id", "date", "flow", "section_name", "survey_type",
        F.lit(None).cast("string").alias("section_type"), "units_covered", "visibility",
        "temperature", "weather")
    published = publish_surveys(empty_early, cleaned, lookups.section_units)
    ids = published.withColumn("__sid", F.regexp_extract("survey_id", r"^(\d+)_", 1)
                               .cast("bigint"))
    return ids.join(entered, "__sid", "left").drop("__sid")


def upsert_survey_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the folder's current surveys through ``merge_batch`` and returns the target."""
    src = SourceCatalog(spark, source_dir)
    tag = hashlib.sha1(src.root.encode()).hexdigest()[:12]
    base = output_path(spark, "upsert", tag)
    target = f"{base}/survey_characteristics"
    stream = spark.readStream.schema(SNORKEL_SURVEYS).parquet(src.stream_path("snorkel_surveys"))
    q = (stream.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
         .foreachBatch(lambda df, _: merge_batch(df, target, src))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    merged = merged_surveys(spark, target)
    if merged is None:
        return Release(spark, source_dir).survey_characteristics.limit(0)
    return merged
