"""Streaming jobs over the review feed.

Every job takes the feed location, a root folder for its checkpoint and result
tables, and runs the stream over what is available (``availableNow``), then
returns the current result table.  Calling it again with the same root resumes
from the saved progress and state: nothing is lost and nothing counts twice.
For a long-running deployment start the same query with another trigger.

Days and hours are UTC, computed from epoch microseconds, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.sources.schemas import REVIEW_SCHEMA
from critiq.streaming.feed import KEPT_SCHEMA, compact_reviews, review_stream, version_changes
from critiq.streaming.tables import BatchTable, merging_handler

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _run(writer, root: str, name: str) -> None:
    query = (writer.option("checkpointLocation", f"{root}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _usable(stars: Column) -> Column:
    return F.when((stars >= 1.0) & (stars <= 5.0), stars)


def _day_of(us: Column) -> Column:
    return F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))


# ---------------------------------------------------------------- append-only ingest

def ingest_reviews(spark: SparkSession, source: str, root: str,
                   max_files: int | None = None) -> DataFrame:
    """Append every distinct review record to ``{root}/reviews`` exactly once.

    Re-deliveries inside a batch collapse on (review_id, ingested_at); rows
    already stored are removed by an anti-join on the same key plus the UTC
    month of ingestion, the table's partition column; the stored table is
    filtered to the batch's months, so only those partitions are read.  A re-run batch finds its rows stored and
    appends nothing.
    """
    table = f"{root}/reviews"
    stored_schema = T.StructType(REVIEW_SCHEMA.fields
                                 + [T.StructField("ingest_month", T.StringType())])

    def stored() -> DataFrame:
        try:
            return spark.read.schema(stored_schema).parquet(table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], stored_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.dropDuplicates(["review_id", "ingested_at"])
                 .withColumn("ingest_month", F.substring(
                     _day_of(F.unix_micros("ingested_at")).cast("string"), 1, 7)))
        keys = ["ingest_month", "review_id", "ingested_at"]
        # a batch spans a few months; naming them prunes the stored table statically
        months = [r[0] for r in fresh.select("ingest_month").distinct().collect()]
        existing = stored().where(F.col("ingest_month").isin(months)).select(*keys)
        new = fresh.join(existing, keys, "left_anti")
        new.write.mode("append").partitionBy("ingest_month").parquet(table)

    _run(review_stream(spark, source, max_files).writeStream.foreachBatch(handle), root, "ingest")
    return stored().drop("ingest_month")


# ---------------------------------------------------------------- latest-version aggregates

_BUSINESS_TOTALS = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("review_count", T.LongType()),
    T.StructField("star_sum", T.DoubleType()), T.StructField("rated", T.LongType())])

_STATE_TOTALS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("review_count", T.LongType()),
    T.StructField("star_sum", T.DoubleType()), T.StructField("rated", T.LongType())])


def _signed_totals(changes: DataFrame, key: str) -> DataFrame:
    stars = _usable(F.col("stars"))
    return changes.groupBy(key).agg(
        F.sum("sign").cast("long").alias("review_count"),
        F.coalesce(F.sum(F.col("sign") * stars), F.lit(0.0)).alias("star_sum"),
        F.sum(F.when(stars.isNotNull(), F.col("sign")).otherwise(0)).cast("long").alias("rated"))


def _add_totals(key: str):
    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        combined = previous.unionByName(batch).groupBy(key).agg(
            F.sum("review_count").alias("review_count"), F.sum("star_sum").alias("star_sum"),
            F.sum("rated").alias("rated"))
        return combined.where(F.col("review_count") != 0)
    return merge


def _means(totals: DataFrame, key: str) -> DataFrame:
    return totals.select(key, "review_count",
                         F.try_divide(F.col("star_sum"), F.col("rated")).alias("mean_stars"))


def business_running_stars(spark: SparkSession, source: str, root: str,
                           max_files: int | None = None) -> DataFrame:
    """Per business: current reviews and their mean usable stars, revised per batch."""
    table = BatchTable(spark, f"{root}/business_totals", _BUSINESS_TOTALS)
    kept = BatchTable(spark, f"{root}/kept_reviews", KEPT_SCHEMA, keep=None)
    reviews = compact_reviews(review_stream(spark, source, max_files))
    merge = _add_totals("business_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = version_changes(batch, kept, batch_id, "latest")
        delta = _signed_totals(changes.where(F.col("business_id").isNotNull()), "business_id")
        table.write(batch_id, merge(table.read(before=batch_id), delta))

    _run(reviews.writeStream.foreachBatch(handle), root, "business_stars")
    return _means(table.read(), "business_id")


def state_stars_live(spark: SparkSession, source: str, businesses: DataFrame, root: str,
                     max_files: int | None = None) -> DataFrame:
    """Per state: current reviews and mean usable stars, against a static directory."""
    table = BatchTable(spark, f"{root}/state_totals", _STATE_TOTALS)
    directory = (businesses.select("business_id", "state")
                 .where(F.col("state").isNotNull()))
    kept = BatchTable(spark, f"{root}/kept_reviews", KEPT_SCHEMA, keep=None)
    reviews = compact_reviews(review_stream(spark, source, max_files))
    merge = _add_totals("state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = version_changes(batch, kept, batch_id, "latest")
        delta = _signed_totals(changes.join(directory, "business_id"), "state")
        table.write(batch_id, merge(table.read(before=batch_id), delta))

    _run(reviews.writeStream.foreachBatch(handle), root, "state_stars")
    return _means(table.read(), "state")


# ---------------------------------------------------------------- first-arrival counts

_DAY_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("business_id", T.StringType()),
    T.StructField("review_count", T.LongType())])


def daily_top_businesses(spark: SparkSession, source: str, root: str, k: int = 10,
                         allowed_lateness_hours: int = 48,
                         max_files: int | None = None) -> DataFrame:
    """Per UTC day of writing, the ``k`` businesses with most newly counted reviews.

    A review counts once, at its first arrival, if that arrival has a business
    and comes at most ``allowed_lateness_hours`` after its day ends.
    """
    table = BatchTable(spark, f"{root}/day_counts", _DAY_COUNTS)
    kept = BatchTable(spark, f"{root}/kept_reviews", KEPT_SCHEMA, keep=None)
    reviews = compact_reviews(review_stream(spark, source, max_files))
    day_start = F.floor(F.col("date_us") / F.lit(DAY_US)) * F.lit(DAY_US)
    on_time = F.col("ingested_us") <= day_start + F.lit(DAY_US + allowed_lateness_hours * HOUR_US)

    def merge(previous: DataFrame, changes: DataFrame) -> DataFrame:
        delta = (changes.where(F.col("business_id").isNotNull() & on_time)
                 .groupBy(_day_of(F.col("date_us")).alias("day"), "business_id")
                 .agg(F.sum("sign").cast("long").alias("review_count")))
        return (previous.unionByName(delta).groupBy("day", "business_id")
                .agg(F.sum("review_count").alias("review_count"))
                .where(F.col("review_count") > 0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = version_changes(batch, kept, batch_id, "first")
        table.write(batch_id, merge(table.read(before=batch_id), changes))

    _run(reviews.writeStream.foreachBatch(handle), root, "daily_top")
    order = Window.partitionBy("day").orderBy(F.col("review_count").desc(), "business_id")
    return (table.read().withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "business_id", "review_count"))


_LATE_ROWS = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.TimestampType()), T.StructField("first_ingested_at", T.TimestampType()),
    T.StructField("delay_hours", T.DoubleType())])

_DAY_AUDIT = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("reviews", T.LongType()),
    T.StructField("late", T.LongType()), T.StructField("max_delay_hours", T.DoubleType())])


def late_review_audit(spark: SparkSession, source: str, root: str, late_after_hours: int = 24,
                      max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per UTC day of writing: reviews, late ones and the greatest delay, plus the late records.

    Delay is first arrival minus writing time.  Late first arrivals are also
    written to a side table, one folder per micro-batch (a re-run batch's copy
    is read instead of added).  Returns (audit, late records).
    """
    table = BatchTable(spark, f"{root}/day_audit", _DAY_AUDIT)
    side = BatchTable(spark, f"{root}/late_reviews", _LATE_ROWS, keep=None)
    kept = BatchTable(spark, f"{root}/kept_reviews", KEPT_SCHEMA, keep=None)
    reviews = compact_reviews(review_stream(spark, source, max_files))
    delay = (F.col("ingested_us") - F.col("date_us")) / F.lit(float(HOUR_US))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = version_changes(batch, kept, batch_id, "first")
        rows = changes.withColumn("_delay", delay).withColumn("_late", F.col("_delay") > late_after_hours)
        side.write(batch_id, rows.where((F.col("sign") > 0) & F.col("_late")).select(
            "review_id", "user_id", "business_id", "stars",
            F.timestamp_micros("date_us").alias("date"),
            F.timestamp_micros("ingested_us").alias("first_ingested_at"),
            F.col("_delay").alias("delay_hours")))
        delta = rows.groupBy(_day_of(F.col("date_us")).alias("day")).agg(
            F.sum("sign").cast("long").alias("reviews"),
            F.sum(F.when(F.col("_late"), F.col("sign")).otherwise(0)).cast("long").alias("late"),
            F.max(F.when(F.col("sign") > 0, F.col("_delay"))).alias("max_delay_hours"))
        previous = table.read(before=batch_id)
        merged = (previous.unionByName(delta).groupBy("day")
                  .agg(F.sum("reviews").alias("reviews"), F.sum("late").alias("late"),
                       F.max("max_delay_hours").alias("max_delay_hours"))
                  .where(F.col("reviews") > 0))
        table.write(batch_id, merged)

    _run(reviews.writeStream.foreachBatch(handle), root, "late_audit")
    return table.read(), side.read_log()


# ---------------------------------------------------------------- native aggregations

_FIRST_BY_USER = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("date", T.TimestampType()),
    T.StructField("review_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("business_id", T.StringType())])


def first_review_per_user(spark: SparkSession, source: str, root: str,
                          max_files: int | None = None) -> DataFrame:
    """Each user's earliest review by writing time (ties by review id).

    A streaming minimum per user over (date, review_id, ingested_at,
    business_id): the business is that of the review's earliest version.
    """
    table = BatchTable(spark, f"{root}/first_reviews", _FIRST_BY_USER)
    firsts = (review_stream(spark, source, max_files).where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.min(F.struct("date", "review_id", "ingested_at", "business_id")).alias("f"))
              .select("user_id", "f.*"))

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        both = previous.unionByName(batch.select(*_FIRST_BY_USER.fieldNames()))
        return (both.groupBy("user_id")
                .agg(F.min(F.struct("date", "review_id", "ingested_at", "business_id")).alias("f"))
                .select("user_id", "f.*"))

    _run(firsts.writeStream.outputMode("update").foreachBatch(merging_handler(table, merge)),
         root, "first_reviews")
    return table.read().select("user_id", "review_id", "date", "business_id")


_WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("review_count", T.LongType())])


def _replace_windows(previous: DataFrame, batch: DataFrame) -> DataFrame:
    kept = previous.join(batch.select("window_start"), "window_start", "left_anti")
    return kept.unionByName(batch.select(*_WINDOW_COUNTS.fieldNames()))


def hourly_review_counts(spark: SparkSession, source: str, root: str,
                         allowed_lateness_hours: int = 24,
                         max_files: int | None = None) -> DataFrame:
    """Distinct reviews per UTC hour of writing, counting records at most a day late.

    A record counts when it arrives at most ``allowed_lateness_hours`` after its
    hour ends; since every later version of a review arrives later still, the
    distinct review ids that pass are exactly the reviews whose first arrival
    passes.  The event-time watermark trails the latest writing time by the
    allowed lateness plus one hour, so a window is closed (and its state
    dropped) only once no record that may still count can reach it.
    """
    table = BatchTable(spark, f"{root}/hourly", _WINDOW_COUNTS)
    lateness = f"{allowed_lateness_hours + 1} hours"
    counts = (review_stream(spark, source, max_files)
              .withWatermark("date", lateness)
              .withColumn("w", F.window("date", "1 hour"))
              .where(F.col("ingested_at")
                     <= F.col("w.end") + F.expr(f"INTERVAL {allowed_lateness_hours} HOURS"))
              .groupBy("w").agg(F.collect_set("review_id").alias("ids"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.size("ids").cast("long").alias("review_count")))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(merging_handler(table, _replace_windows)), root, "hourly")
    return table.read()


def watermarked_hourly_counts(spark: SparkSession, source: str, root: str,
                              delay: str = "2 hours", max_files: int | None = None) -> DataFrame:
    """Distinct reviews per UTC hour, dropping records behind a watermark of ``delay``.

    The watermark trails the latest writing time seen in earlier micro-batches;
    records older than it are discarded by Spark, so the result depends on how
    the feed is split into batches, as with any watermark.
    """
    table = BatchTable(spark, f"{root}/watermarked", _WINDOW_COUNTS)
    counts = (review_stream(spark, source, max_files)
              .withWatermark("date", delay)
              .groupBy(F.window("date", "1 hour").alias("w"))
              .agg(F.collect_set("review_id").alias("ids"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.size("ids").cast("long").alias("review_count")))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(merging_handler(table, _replace_windows)), root, "watermarked")
    return table.read()
