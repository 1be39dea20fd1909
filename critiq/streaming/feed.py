"""The review feed as a stream, and per-review version tracking.

``review_stream`` reads a folder (or a single file) of review records as a
file stream with the declared schema.

``version_changes`` keeps one row per review, its first arrival (smallest
``ingested_at``) or its latest version, in a log with a part for each micro-batch.
When a batch brings a row that replaces the kept one, it returns ``-1`` for the old
row and ``+1`` for the new one, so downstream sums (counts per business, per state,
per day) stay exact when versions change, and re-deliveries change nothing.  Each
batch is compared with the log by joins on ``review_id`` (no skew); a batch that runs
again after a failure compares with the parts before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.sources.schemas import REVIEW_SCHEMA
from critiq.streaming.tables import BatchTable

TRACKED = ["user_id", "business_id", "stars", "date_us", "ingested_us"]

STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date_us", T.LongType()),
    T.StructField("ingested_us", T.LongType()),
])


KEPT_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("new", STATE_SCHEMA),
    T.StructField("old", STATE_SCHEMA),
])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def review_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Review records from ``source`` (a folder of Parquet files, or one file) as a stream."""
    path = source
    if _is_file(spark, source):
        # a file stream reads folders or patterns; a one-character class matches the file
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def compact_reviews(stream: DataFrame) -> DataFrame:
    """The tracked columns of a stream of review records."""
    return stream.select(
        "review_id", "user_id", "business_id", "stars",
        F.unix_micros("date").alias("date_us"), F.unix_micros("ingested_at").alias("ingested_us"))


def version_changes(batch: DataFrame, kept: BatchTable, batch_id: int, keep: str = "latest") -> DataFrame:
    """Signed changes of the kept version per review (``keep``: "first" or "latest").

    ``batch`` is a micro-batch of ``compact_reviews``; ``kept`` is the job's log of kept
    versions (``KEPT_SCHEMA``), to which this batch's are added.
    """
    if keep not in ("first", "latest"):
        raise ValueError(keep)
    best = F.min_by if keep == "first" else F.max_by
    version = F.struct(*TRACKED)
    fresh = batch.groupBy("review_id").agg(best(version, "ingested_us").alias("new"))
    if kept.is_empty(before=batch_id):
        changed = fresh.withColumn("old", F.lit(None).cast(STATE_SCHEMA))
    else:
        before = (kept.read_log(before=batch_id).join(fresh.select("review_id"), "review_id", "left_semi")
                  .groupBy("review_id").agg(best("new", "new.ingested_us").alias("old")))
        at, was = F.col("new.ingested_us"), F.col("old.ingested_us")
        changed = (fresh.join(before, "review_id", "left")
                   .where(F.col("old").isNull() | (at < was if keep == "first" else at > was)))
    kept.write(batch_id, changed)
    changed = kept.read_log(before=batch_id + 1, since=batch_id)
    return (changed.select(F.lit(1).alias("sign"), "review_id", "new.*")
            .unionByName(changed.where(F.col("old").isNotNull())
                         .select(F.lit(-1).alias("sign"), "review_id", "old.*")))
