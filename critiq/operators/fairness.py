"""Ratings of businesses, corrected for lenient reviewers and for few reviews.

Every user has a leniency and every business a merit; a rating is their sum with the
overall mean, and both are drawn towards 0 where there are few ratings.  This makes one
linear equation for each user and business.  The users' equations are put into the
businesses', and the rest is solved by conjugate gradients: each step passes the current
direction from businesses to users and back, as joins and sums over the ratings.

In each remaining equation the business's own coefficient exceeds all others together by
the damping or more.  So no merit is farther from its exact value than the largest
residual divided by the damping, which tells when to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions.columns import usable_stars
from critiq.session import stored


def _sums(pairs: DataFrame, key: str, value: Column) -> DataFrame:
    return pairs.groupBy(key).agg(F.sum(value).alias("_sum"))


def adjusted_ratings(reviews: DataFrame, damping: float = 5.0, error: float = 2e-5,
                     max_steps: int = 500) -> DataFrame:
    """Number, plain mean and adjusted mean of each business's ratings.

    Each adjusted mean is within ``error`` of the exact solution.  Only stars from 1 to 5 by
    a known user for a known business are ratings.
    """
    ratings = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                            & usable_stars().isNotNull())
    pairs = stored(ratings.groupBy("user_id", "business_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")), "rated-pairs")
    total = pairs.agg(F.sum("n"), F.sum("stars")).first()
    mean = total[1] / total[0] if total[0] else 0.0
    excess = F.col("stars") - F.col("n") * F.lit(mean)
    users = stored(pairs.groupBy("user_id").agg(F.sum("n").alias("_n"), F.sum(excess).alias("_sum"))
                   .select("user_id", (1 / (F.col("_n") + damping)).alias("share"), "_sum"), "leniency")

    def through_users(values: DataFrame) -> DataFrame:
        """Each business's sum over its ratings of their users' ``_sum`` times ``share``."""
        return (pairs.join(values.join(users.select("user_id", "share"), "user_id")
                           .select("user_id", (F.col("_sum") * F.col("share")).alias("_part")), "user_id")
                .groupBy("business_id").agg(F.sum(F.col("n") * F.col("_part")).alias("_back")))

    own = pairs.groupBy("business_id").agg(
        F.sum("n").alias("rating_count"), F.sum("stars").alias("_stars"), F.sum(excess).alias("_excess"))
    state = stored(
        own.join(through_users(users.select("user_id", "_sum")), "business_id")
        .select("business_id", "rating_count", "_stars", F.lit(0.0).alias("merit"),
                (F.col("_excess") - F.col("_back")).alias("rest"),
                ((F.col("_excess") - F.col("_back")) / (F.col("rating_count") + damping)).alias("step")), "merits")
    size = F.sum(F.col("rest") * F.col("rest") / (F.col("rating_count") + damping))
    length, largest = state.agg(size, F.max(F.abs("rest"))).first()
    for _ in range(max_steps):
        if not largest or largest <= damping * error:
            break
        moved = (pairs.join(state.select("business_id", "step"), "business_id")
                 .groupBy("user_id").agg(F.sum(F.col("n") * F.col("step")).alias("_sum")))
        state = stored(
            state.join(through_users(moved), "business_id")
            .withColumn("_image", F.col("step") * (F.col("rating_count") + damping) - F.col("_back"))
            .drop("_back"), "merits")
        pace = length / state.agg(F.sum(F.col("step") * F.col("_image"))).first()[0]
        state = (state.withColumn("merit", F.col("merit") + pace * F.col("step"))
                 .withColumn("rest", F.col("rest") - pace * F.col("_image")).drop("_image"))
        before = length
        length, largest = state.agg(size, F.max(F.abs("rest"))).first()
        state = state.withColumn("step", F.col("rest") / (F.col("rating_count") + damping)
                                 + length / before * F.col("step"))
    else:
        raise RuntimeError(f"no solution within {error} after {max_steps} steps")
    return state.select("business_id", "rating_count", (F.col("_stars") / F.col("rating_count")).alias("mean_stars"),
                        (F.lit(mean) + F.col("merit")).alias("adjusted_stars"))
