"""Profiles from the current reviews: telling words of businesses, and how long users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.operators.reviews import utc_wall_clock
from critiq.session import stored


def keyword_profiles(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each business's reviews apart from those of the others.

    Words are runs of Unicode letters in lower case.  A word's score is its number of
    occurrences times the logarithm of the share of businesses without it; words that every
    business has tell nothing.  Ties go to the word that sorts first.
    """
    words = (current.where(F.col("business_id").isNotNull())
             .select("business_id", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), 1)).alias("word"))
             .groupBy("business_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences")))
    words = stored(words, "business-words")
    businesses = words.select("business_id").distinct().count()
    # stored, so that its size is known: a vocabulary that fits is sent to the words, not they to it
    spread = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1), "shared-words")
    best = Window.partitionBy("business_id").orderBy(F.desc("score"), "word")
    holders = F.coalesce("_n", F.lit(1))
    return (words.join(spread, "word", "left")
            .withColumn("score", F.round(F.col("occurrences") * F.log(F.lit(businesses) / holders), 6))
            .where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("business_id", "rank", "word", "occurrences", "score"))


def retention_cohorts(current: DataFrame) -> DataFrame:
    """Of the users who began reviewing in a month, how many reviewed in each later month.

    Months are UTC calendar months of writing.
    """
    written = utc_wall_clock(current, "date")
    users = (current.where(F.col("user_id").isNotNull())
             .select("user_id", (F.year(written) * 12 + F.month(written) - 1).alias("month"))
             # a user has one value for each month of the feed at most
             .groupBy("user_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months")))
    active = (users.select("first", F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    began = active.where(F.col("months_later") == 0).select("first", F.col("active_users").alias("cohort_users"))
    return active.join(began, "first").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
