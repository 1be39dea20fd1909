"""The past of the review feed: every version of a review, and what readers saw at any time.

A stored history holds each version with its period of validity.  A merge rewrites only
the reviews that the new records touch: it writes all their versions anew, as one more
part of the table, and readers take each review from the last part that has it.  Late
versions thus split the period they fall into, and merging the same records again, or
in another order, gives the same history.

What a business showed at a moment is the sum of all changes before it.  Changes and
questions are summed by business and hour first, so no window ever holds more than one
hour of a business or its hours, however popular it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.columns import usable_stars
from critiq.sources.schemas import HISTORY_SCHEMA, REVIEW_SCHEMA

_HOUR = 3_600_000_000


def review_versions(records: DataFrame) -> DataFrame:
    """Every version of every review: its number and the period in which it was the valid one.

    Records equal in (review_id, ingested_at) are one version.  ``valid_to`` is NULL for the
    latest one.  All other columns are kept as they are.
    """
    by_time = Window.partitionBy("review_id").orderBy("ingested_at")
    return (records.withColumn("_previous", F.lag("ingested_at").over(by_time))
            .where(~F.col("_previous").eqNullSafe(F.col("ingested_at")))
            .withColumn("version", F.row_number().over(by_time))
            .withColumn("valid_to", F.lead("ingested_at").over(by_time))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumnRenamed("ingested_at", "valid_from").drop("_previous"))


def latest_parts(parts: DataFrame, part: str = "part") -> DataFrame:
    """Of a table written in numbered parts, each review's rows from the last part that has it."""
    newest = parts.groupBy("review_id").agg(F.max(part).alias(part))
    return parts.join(newest, ["review_id", part], "left_semi").drop(part)


def changed_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """The new history of all reviews of which ``records`` brings an unknown version."""
    known = history.select("review_id", F.col("valid_from").alias("ingested_at"))
    touched = records.join(known, ["review_id", "ingested_at"], "left_anti").select("review_id").distinct()
    columns = REVIEW_SCHEMA.fieldNames()
    stored = history.withColumnRenamed("valid_from", "ingested_at").select(*columns)
    return (review_versions(stored.unionByName(records.select(*columns))
                            .join(touched, "review_id", "left_semi"))
            .select(*HISTORY_SCHEMA.fieldNames()))


def rating_shown_at_writing(records: DataFrame) -> DataFrame:
    """For each current review, the number and mean of the stars its business showed when it was written.

    A business shows the versions that arrived before that moment, each review with its
    latest one.  Only stars from 1 to 5 are shown; the mean of none is NULL.
    """
    versions = review_versions(records.select("review_id", "ingested_at", "business_id", "stars", "date"))
    shown = (versions.where(F.col("business_id").isNotNull() & usable_stars().isNotNull())
             .select("business_id", F.explode(F.array(
                 F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("n"), F.col("stars").alias("s")),
                 F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("n"), (-F.col("stars")).alias("s")))
             ).alias("change"))
             .select("business_id", F.col("change.*")).where(F.col("at").isNotNull())
             .groupBy("business_id", "at").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    asked = (versions.where(F.col("is_current") & F.col("business_id").isNotNull())
             .select("business_id", F.col("date").alias("at"), "review_id", "stars"))
    rows = (shown.unionByName(asked, allowMissingColumns=True)
            .withColumn("_hour", F.floor(F.unix_micros("at") / F.lit(_HOUR))))
    hours = rows.groupBy("business_id", "_hour").agg(F.sum("n").alias("_n"), F.sum("s").alias("_s"))
    earlier = (Window.partitionBy("business_id").orderBy("_hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = hours.select("business_id", "_hour", F.sum("_n").over(earlier).alias("_n0"),
                          F.sum("_s").over(earlier).alias("_s0"))
    # at equal times questions come first: what arrives at that moment is not shown yet
    within = (Window.partitionBy("business_id", "_hour")
              .orderBy("at", F.col("review_id").isNull()).rowsBetween(Window.unboundedPreceding, 0))

    def total(value: str, start: str):
        return F.coalesce(F.sum(value).over(within), F.lit(0)) + F.coalesce(F.col(start), F.lit(0))

    return (rows.join(starts, ["business_id", "_hour"])
            .withColumn("shown_count", total("n", "_n0").cast("long"))
            .withColumn("_sum", total("s", "_s0"))
            .where(F.col("review_id").isNotNull())
            .select("review_id", "business_id", "stars", "shown_count",
                    F.when(F.col("shown_count") > 0, F.col("_sum") / F.col("shown_count")).alias("shown_mean")))
