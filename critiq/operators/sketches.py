"""Approximate statistics of the review feed, each in one aggregation pass.

* distinct reviewers per business: HyperLogLog++ sketches merged map-side; the
  few businesses whose estimate is small are recounted exactly, so small
  counts are exact and large ones carry the sketch's relative error;
* text-length quantiles per star rating: Greenwald-Khanna summaries
  (``percentile_approx``) merged map-side;
* heavy businesses: per-business counts combined map-side, so the hot key never
  reaches a reducer as more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.25, 0.5, 0.75, 0.99]
STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]


def approx_distinct_users_per_business(current: DataFrame, rsd: float = 0.02,
                                       exact_limit: int = 400) -> DataFrame:
    """Estimated distinct non-null reviewers per non-null business.

    Businesses whose sketch estimate is at most ``exact_limit`` are counted
    exactly from their (business, user) pairs, which bounds the extra shuffle
    to the rows of small businesses.  With ``rsd`` 0.02 a sketch holds 4,096
    registers per business and a 10% error is a five-sigma event.
    """
    rows = current.where(F.col("business_id").isNotNull()).select("business_id", "user_id")
    sketched = rows.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("_approx"))
    small = sketched.where(F.col("_approx") <= exact_limit).select("business_id")
    exact = (rows.join(small, "business_id", "left_semi")
             .groupBy("business_id").agg(F.count_distinct("user_id").alias("_exact")))
    return (sketched.join(exact, "business_id", "left")
            .select("business_id",
                    F.coalesce("_exact", "_approx").cast("long").alias("distinct_users")))


def approx_review_length_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of text length (code points) per star value.

    Rank error is at most ``n / accuracy`` per group.
    """
    rows = (current.where(F.col("stars").isin(STAR_VALUES) & F.col("text_length").isNotNull())
            .select("stars", F.col("text_length").alias("len")))
    q = F.percentile_approx("len", QUANTILES, accuracy)
    return (rows.groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("stars", "n",
                    *[F.col("_q")[i].cast("int").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


def heavy_businesses(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of the current reviews.

    Counts are exact, which is inside any approximate tolerance; the total is a
    one-row frame, so the cross join pairs each business with a single row.
    """
    counts = (current.where(F.col("business_id").isNotNull())
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count")))
    total = counts.agg(F.sum("review_count").alias("_n"))
    return (counts.crossJoin(total)
            .where(F.col("review_count") >= F.col("_n") * F.lit(min_share))
            .select("business_id", "review_count",
                    (F.col("review_count") / F.col("_n")).alias("share")))
