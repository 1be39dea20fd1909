"""Review-feed analytics: current versions, counts, top lists and state statistics.

The feed delivers some reviews several times: exact re-deliveries and newer
versions (same ``review_id``, later ``ingested_at``).  Every statistic here is
computed over *current* reviews, the latest version of each review.

Scale notes.  ``current_reviews`` is one shuffle on ``review_id`` (a key with no
skew) with a per-group limit of one row, which Spark applies map-side before
the shuffle.  Everything keyed by business pre-aggregates per business first,
so the hot business (a tenth of the feed) collapses map-side into one partial
row per task before any shuffle or join; the business directory is then joined
to one row per business, never to the review rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.columns import code_point_length, usable_stars

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny",
                  "cool", "text", "date", "ingested_at"]


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def utc_wall_clock(df: DataFrame, column: str) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows UTC time."""
    return F.to_utc_timestamp(F.col(column), _session_tz(df))


def with_text_length(reviews: DataFrame) -> DataFrame:
    """Add ``text_length`` in code points, so that later shuffles need not carry the text."""
    return reviews.withColumn("text_length", code_point_length("text"))


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every review: per ``review_id`` the row with the latest ``ingested_at``.

    Rows equal in (review_id, ingested_at) are identical, so the choice is unique.
    ``columns`` limits the carried columns (review_id is always kept).
    """
    keep = columns or REVIEW_COLUMNS
    carried = ["review_id"] + [c for c in keep if c not in ("review_id", "ingested_at")]
    latest = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    out = (reviews.select(*carried, "ingested_at")
           .withColumn("_rn", F.row_number().over(latest))
           .where(F.col("_rn") == 1)
           .drop("_rn"))
    if "ingested_at" not in keep:
        out = out.drop("ingested_at")
    return out


def useful_review_count(current: DataFrame) -> DataFrame:
    """Reviews marked useful at least once (``useful > 0``); NULL never counts."""
    return current.agg(F.count_if(F.col("useful") > 0).alias("useful_count"))


def star_review_count(current: DataFrame, stars: float = 5.0,
                      alias: str = "five_star_count") -> DataFrame:
    """Reviews whose stars equal ``stars`` exactly."""
    return current.agg(F.count_if(F.col("stars") == F.lit(stars)).alias(alias))


def longest_text_length(current: DataFrame) -> DataFrame:
    """Greatest text length in code points; NULL text ignored, 0 when none."""
    return current.agg(
        F.coalesce(F.max("text_length"), F.lit(0)).cast("int")
        .alias("longest_characters"))


def distinct_count(current: DataFrame, key: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of ``key``."""
    return current.agg(F.count_distinct(key).alias(alias))


def top_by_count(current: DataFrame, key: str, k: int = 20,
                 count_col: str = "review_count") -> DataFrame:
    """The ``k`` non-null keys with most rows, by count descending then key ascending.

    The grouped counts are reduced with a top-k (TakeOrderedAndProject); only
    those ``k`` rows are ranked.
    """
    counts = (current.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias(count_col)))
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def _id_counts(current: DataFrame, key: str) -> DataFrame:
    return (current.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("count")))


def _top_list(counts: DataFrame, key: str, k: int, alias: str) -> DataFrame:
    """The ``k`` largest counts as an array of (id, count), plus the number of ids."""
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("_neg"),
                                                   F.col(key).alias("id"), "count")))
    listed = top.agg(F.transform(ordered, lambda s: F.struct(s["id"].alias("id"),
                                                             s["count"].alias("count")))
                     .alias(alias))
    return listed.crossJoin(counts.agg(F.count(F.lit(1)).alias(f"_{alias}_n")))


def review_summary(current: DataFrame, k: int = 20) -> DataFrame:
    """The review summary as one row.

    Columns: useful_count, 5_stars_rating, longest_characters, distinct_users,
    top_20_users, distinct_business, top_20_businesses (top lists are arrays of
    (id, count) in rank order).  Distinct counts and top lists come from the
    same per-id counts, so each id column is aggregated once; only one-row
    frames are cross-joined.  ``current`` is read three times: pass it materialised.
    """
    scalars = current.agg(
        F.count_if(F.col("useful") > 0).alias("useful_count"),
        F.count_if(F.col("stars") == 5.0).alias("5_stars_rating"),
        F.coalesce(F.max("text_length"), F.lit(0)).cast("int")
        .alias("longest_characters"))
    users = _top_list(_id_counts(current, "user_id"), "user_id", k, "top_20_users")
    businesses = _top_list(_id_counts(current, "business_id"), "business_id", k,
                           "top_20_businesses")
    return (scalars.crossJoin(users).crossJoin(businesses)
            .select("useful_count", "5_stars_rating", "longest_characters",
                    F.col("_top_20_users_n").alias("distinct_users"), "top_20_users",
                    F.col("_top_20_businesses_n").alias("distinct_business"),
                    "top_20_businesses"))


def reviews_with_state(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join of current reviews with the directory on the exact business_id."""
    return (current.select("review_id", "user_id", "business_id", "stars")
            .join(businesses.select("business_id", "state"), "business_id")
            .select("review_id", "user_id", "business_id", "stars", "state"))


def per_business_totals(current: DataFrame) -> DataFrame:
    """One row per non-null business: review count and usable-star sum and count.

    This is the map-side-combinable pre-aggregate every state statistic starts from.
    """
    stars = usable_stars("stars")
    return (current.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum(stars).alias("star_sum"),
                 F.count(stars).alias("rated"),
                 F.count_if(stars == 5.0).alias("five_star")))


def _with_state(totals: DataFrame, businesses: DataFrame, *extra: str) -> DataFrame:
    directory = businesses.select("business_id", "state", *extra).where(F.col("state").isNotNull())
    return totals.join(directory, "business_id")


def state_average_stars(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean usable stars per state (each current review once), ranked.

    ``rank`` is 1 for the highest mean; ties go to the state ascending.  States
    without usable stars are omitted.  The ranking window sees one row per state.
    """
    by_state = (_with_state(per_business_totals(current), businesses)
                .groupBy("state")
                .agg(F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("stars"))
                .where(F.col("stars").isNotNull()))
    rank = F.row_number().over(Window.orderBy(F.col("stars").desc(), F.col("state").asc()))
    return by_state.withColumn("rank", rank.cast("int"))


def top_states(current: DataFrame, businesses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best states of ``state_average_stars``."""
    return state_average_stars(current, businesses).where(F.col("rank") <= k)


def orphan_review_businesses(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses referenced by reviews but absent from the directory."""
    totals = (current.where(F.col("business_id").isNotNull())
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("review_count"),
                   F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return totals.join(businesses.select("business_id"), "business_id", "left_anti")


def business_review_stats(current: DataFrame) -> DataFrame:
    """Per business: reviews, mean usable stars, vote totals, first and last dates."""
    stars = usable_stars("stars")
    return (current.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg(stars).alias("mean_stars"),
                 F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("useful_total"),
                 F.coalesce(F.sum("funny"), F.lit(0)).cast("long").alias("funny_total"),
                 F.coalesce(F.sum("cool"), F.lit(0)).cast("long").alias("cool_total"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def top_businesses_per_state(current: DataFrame, businesses: DataFrame,
                             k: int = 3) -> DataFrame:
    """Per state the ``k`` businesses with most current reviews (ties by id).

    Counts are per business before the join; the per-state top-k window is
    limited map-side (window group limit) before its shuffle.
    """
    totals = per_business_totals(current).select("business_id", "reviews")
    joined = _with_state(totals, businesses, "name")
    order = Window.partitionBy("state").orderBy(F.col("reviews").desc(),
                                                F.col("business_id").asc())
    return (joined.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("state", F.col("rank").cast("int").alias("rank"), "business_id",
                    "name", F.col("reviews").alias("review_count")))


def state_city_review_rollup(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review counts and mean usable stars per (state, city), per state and overall."""
    joined = _with_state(per_business_totals(current), businesses, "city")
    rolled = (joined.rollup("state", "city")
              .agg(F.sum("reviews").alias("review_count"),
                   F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("mean_stars"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "state", "city",
                         F.col("review_count").cast("long"), "mean_stars")


def monthly_state_average_stars(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean usable stars per state and UTC calendar month of writing ('YYYY-MM')."""
    stars = usable_stars("stars")
    month = F.date_format(utc_wall_clock(current, "date"), "yyyy-MM")
    per_business = (current.where(F.col("business_id").isNotNull() & stars.isNotNull())
                    .groupBy("business_id", month.alias("month"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(stars).alias("s")))
    return (_with_state(per_business, businesses)
            .groupBy("state", "month")
            .agg(F.sum("n").alias("review_count"),
                 F.try_divide(F.sum("s"), F.sum("n")).alias("mean_stars")))


def state_five_star_share(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per state: reviews with usable stars, five-star ones, and their share."""
    return (_with_state(per_business_totals(current), businesses)
            .groupBy("state")
            .agg(F.sum("rated").alias("rated"), F.sum("five_star").alias("five_star"))
            .where(F.col("rated") > 0)
            .withColumn("share", F.try_divide(F.col("five_star"), F.col("rated"))))


def user_vote_totals(current: DataFrame) -> DataFrame:
    """Per user: current reviews, vote totals and mean text length in code points."""
    return (current.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("useful_total"),
                 F.coalesce(F.sum("funny"), F.lit(0)).cast("long").alias("funny_total"),
                 F.coalesce(F.sum("cool"), F.lit(0)).cast("long").alias("cool_total"),
                 F.avg("text_length").alias("mean_text_length")))


def review_star_revisions(reviews: DataFrame) -> DataFrame:
    """Reviews whose stars differ between their first and latest version.

    A NULL on one side and a value on the other counts as a change.
    """
    return (reviews.groupBy("review_id")
            .agg(F.count_distinct("ingested_at").alias("versions"),
                 F.min_by("stars", "ingested_at").alias("first_stars"),
                 F.max_by("stars", "ingested_at").alias("latest_stars"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("latest_ingested_at"))
            .where((F.col("versions") >= 2)
                   & ~F.col("first_stars").eqNullSafe(F.col("latest_stars"))))


VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def validation_reason() -> Column:
    """First failed check of a review row, or NULL when the row is valid."""
    missing = (F.col("review_id").isNull() | F.col("user_id").isNull()
               | F.col("business_id").isNull() | F.col("stars").isNull())
    bad_stars = ~F.col("stars").isin(VALID_STARS)
    negative = ((F.col("useful") < 0) | (F.col("funny") < 0) | (F.col("cool") < 0))
    return (F.when(missing, "missing_field")
            .when(bad_stars, "bad_stars")
            .when(F.coalesce(negative, F.lit(False)), "negative_votes"))


def validate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid rows (re-deliveries collapsed) and a quarantine.

    Valid rows keep every version (distinct ``ingested_at``) of a review.  The
    quarantine holds each invalid delivery once, with its first failed check in
    ``reason``.  Since rows equal in (review_id, ingested_at) are identical,
    collapsing on that key is the same as collapsing whole rows, without
    hashing the long texts.
    """
    tagged = reviews.withColumn("reason", validation_reason())
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["review_id", "ingested_at"]))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a table of latest versions keyed by ``review_id``.

    A stored row is replaced only by a strictly later ``ingested_at``; older and
    repeated rows change nothing, so merging is order-independent and idempotent.
    """
    cols = existing.columns
    return current_reviews(existing.unionByName(updates.select(*cols)), cols)


def normalised_state(column: str = "state") -> Column:
    """A region code as typed by people: blanks trimmed, upper case; empty becomes NULL."""
    cleaned = F.upper(F.trim(F.col(column)))
    return F.when(cleaned != "", cleaned)


def normalised_state_average_stars(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean usable stars per *normalised* state code (' nv' and 'NV' together), ranked."""
    directory = businesses.select("business_id", normalised_state().alias("state"))
    return state_average_stars(current, directory)


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per (business_id, category): the comma-separated list split, trimmed, de-duplicated."""
    parts = F.transform(F.split(F.col("categories"), ","), lambda c: F.trim(c))
    return (businesses.where(F.col("categories").isNotNull())
            .select("business_id", F.explode(F.array_distinct(parts)).alias("category"))
            .where(F.col("category") != ""))


def category_review_stats(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: businesses listed, their current reviews and mean usable stars.

    Reviews are totalled per business before the join, so a business's reviews
    are counted once for each of its distinct categories.
    """
    totals = per_business_totals(current)
    listed = business_categories(businesses)
    return (listed.join(totals, "business_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("review_count"),
                 F.try_divide(F.sum("star_sum"), F.sum("rated")).alias("mean_stars")))


def clean_directory(businesses: DataFrame) -> DataFrame:
    """The business directory with its typing noise removed.

    Names and cities are trimmed; states are trimmed and upper-cased (empty
    becomes NULL); empty postal codes become NULL; categories become a sorted
    array of distinct trimmed names (NULL stays NULL); the wifi attribute loses
    its quoting variants (``u'free'`` and ``'no'`` read as ``free`` and ``no``).
    """
    parts = F.transform(F.split(F.col("categories"), ","), lambda c: F.trim(c))
    wifi = F.regexp_replace(F.lower(F.trim(F.col("attributes.wifi"))), r"^u?'(.*)'$", "$1")
    return businesses.select(
        "business_id",
        F.trim("name").alias("name"),
        F.trim("city").alias("city"),
        normalised_state().alias("state"),
        F.when(F.trim("postal_code") != "", F.trim("postal_code")).alias("postal_code"),
        "latitude", "longitude", "is_open",
        F.when(F.col("categories").isNotNull(),
               F.array_sort(F.array_distinct(F.filter(parts, lambda c: c != ""))))
        .alias("categories"),
        F.col("attributes.price_range").alias("price_range"),
        F.col("attributes.accepts_cards").alias("accepts_cards"),
        F.when(wifi != "", wifi).alias("wifi"))
