"""Rating prediction: neighbourhood filtering (user- and item-based) and ALS.

Definitions.  ``mu_x`` is the mean of *all* training stars of user or business
``x``.  The weight of two users (or two businesses) is

    w(x, y) = sum (r_x - mu_x)(r_y - mu_y) / (sqrt(sum (r_x - mu_x)^2) * sqrt(sum (r_y - mu_y)^2))

with the sums over co-rated entries only, and 0 when the denominator is 0.
This is not Pearson correlation on the co-rated means.

Weights use the scaled deviation ``n_x * r - sum_x r``: for whole or half stars
it is an exact integer, so a true zero stays zero, and the factor ``n_x``
cancels in ``w``.

Scale notes.  Per-user and per-business statistics are grouped aggregates
joined back (no window holds a whole user or business).  Weights are computed
only for the pairs some test row needs, in the cells of a grid
(``critiq.functions.blocks``).  Predictions add them up there, so the many pairs of
a very popular business's raters are never shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions.blocks import block_of, every_block, matches, numbered, slices
from critiq.functions.ranking import dense_index
from critiq.session import stored
from critiq.sources.readers import drop_header_rows

DEFAULT_RATING = 3.0
ALS_COLD_START = 3.7


def rating_profiles(train: DataFrame, by: str) -> DataFrame:
    """Per ``by`` (user_id or business_id): number of train ratings and their mean."""
    return train.groupBy(by).agg(F.count(F.lit(1)).alias("rating_count"),
                                 F.avg("stars").alias("mean_stars"))


def centered_ratings(train: DataFrame, by: str = "user_id") -> DataFrame:
    """Every rating with its ``by``-side count, mean, deviation and leave-one-out mean.

    Adds ``count``, ``mean``, ``deviation`` (stars - mean), ``loo_mean`` (mean of
    the other ratings, NULL when there is none) and ``scaled`` (count * stars -
    sum, the exact scaled deviation).
    """
    stats = train.groupBy(by).agg(F.count(F.lit(1)).alias("count"),
                                  F.sum("stars").alias("_sum"))
    return (train.join(stats, by)
            .withColumn("mean", F.col("_sum") / F.col("count"))
            .withColumn("deviation", F.col("stars") - F.col("mean"))
            .withColumn("loo_mean", F.try_divide(F.col("_sum") - F.col("stars"),
                                                 F.col("count") - F.lit(1)))
            .withColumn("scaled", F.col("count") * F.col("stars") - F.col("_sum"))
            .drop("_sum"))


#: rows of a cell: pairs to score, ratings of entities to score, ratings of their partners
_ASKED, _OWN, _PARTNER = 0, 1, 2


def _weigh(table: pa.Table, min_weight: float, sums: bool) -> Iterator[pa.RecordBatch]:
    """The weights of a cell's pairs, or their sums for each pair to score."""
    role = table["role"].to_numpy()
    partner = table.filter(pa.array(role == _PARTNER)).sort_by("key")
    own = table.filter(pa.array(role != _PARTNER)).sort_by("id")
    (x, x_names), (y, y_names) = numbered(own["id"]), numbered(partner["id"])
    key, scaled, asked = own["key"].to_numpy(), own["scaled"].to_numpy(), own["role"].to_numpy() == _ASKED
    y_key, y_scaled, y_value = (partner[c].to_numpy() for c in ("key", "scaled", "value"))
    for part in slices(x, key, y_key):
        at, to = matches(key[part], y_key)
        at += part.start
        pair, wanted = x[at] * len(y_names) + y[to], asked[at]
        pairs, which = np.unique(pair[wanted], return_inverse=True)
        if not len(pairs):
            continue
        place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        both = ~wanted & (pairs[place] == pair)
        place, a, b = place[both], scaled[at[both]], y_scaled[to[both]]
        common, product, a_squares, b_squares = (
            np.bincount(place, weights, len(pairs)) for weights in (None, a * b, a * a, b * b))
        size = np.sqrt(a_squares) * np.sqrt(b_squares)
        weight = np.divide(product, size, out=np.zeros(len(pairs)), where=size > 0)
        if sums:
            row, weight, value = at[wanted], weight[which], y_value[to[wanted]]
            used = ~np.isnan(value) & (weight > min_weight)
            if not used.any():
                continue
            rows, row = np.unique(row[used], return_inverse=True)
            weight, value = weight[used], value[used]
            yield pa.RecordBatch.from_arrays(
                [x_names.take(pa.array(x[rows])), pa.array(key[rows]),
                 pa.array(np.bincount(row, weight * value, len(rows))),
                 pa.array(np.bincount(row, np.abs(weight), len(rows)))], ["id", "key", "_num", "_den"])
        else:
            yield pa.RecordBatch.from_arrays(
                [x_names.take(pa.array(pairs // len(y_names))), y_names.take(pa.array(pairs % len(y_names))),
                 pa.array(common.astype(np.int64)), pa.array(weight)], ["x", "y", "co_rated", "weight"])


def _weighed(train: DataFrame, pairs: DataFrame, by: str, other: str, value: Column | None = None,
             min_weight: float = -math.inf) -> DataFrame:
    """Weights between the ``by`` side of each test pair and all that share its ``other`` side.

    Returns ``x, y, co_rated, weight``.  With a ``value`` of the partners' ratings, returns
    for each test pair the sums ``_num`` of weight times value and ``_den`` of absolute
    weights instead, over values that are not NULL and weights above ``min_weight``.
    """
    keys = stored(dense_index(train, other, "key"), "rated")
    ratings = stored(centered_ratings(train, by).join(keys, other)
                     .select(F.col(by).alias("id"), "key", "scaled",
                             (F.lit(None) if value is None else value).cast("double").alias("value")), "centered")
    known = pairs.join(train.select(by).distinct(), by, "left_semi")
    asked = known.join(keys, other).select(F.col(by).alias("id"), "key").distinct()
    own = ratings.join(asked.select("id").distinct(), "id", "left_semi").select("id", "key", "scaled")
    left = (asked.select("id", "key", F.lit(0.0).alias("scaled"), F.lit(_ASKED).alias("role"))
            .unionByName(own.withColumn("role", F.lit(_OWN)))
            .withColumns({"value": F.lit(None).cast("double"), "_a": block_of("id")}).withColumn("_b", every_block()))
    right = (ratings.withColumns({"role": F.lit(_PARTNER), "_b": block_of("id")}).withColumn("_a", every_block()))

    sums = value is not None

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _weigh(pa.Table.from_batches(batches), min_weight, sums)

    cells = left.unionByName(right).groupBy("_a", "_b")
    if not sums:
        return cells.applyInArrow(weigh, "x string, y string, co_rated long, weight double")
    return (cells.applyInArrow(weigh, "id string, key int, _num double, _den double")
            .groupBy("id", "key").agg(F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
            .join(keys, "key").select(F.col("id").alias(by), other, "_num", "_den"))


def distinct_test_pairs(raw_test: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs to score, header rows removed."""
    return drop_header_rows(raw_test).select("user_id", "business_id").distinct()


def user_pair_weights(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weights between each test user and every train rater of the test business."""
    return (_weighed(train, pairs, "user_id", "business_id")
            .withColumnsRenamed({"x": "user_id", "y": "other_user_id"}))


def business_pair_weights(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weights between each test business and every business its test user rated."""
    return (_weighed(train, pairs, "business_id", "user_id")
            .withColumnsRenamed({"x": "business_id", "y": "other_business_id"}))


def _clamp(c):
    return F.least(F.greatest(c, F.lit(1.0)), F.lit(5.0))


def predict_user_cf(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """User-based prediction for each distinct test pair.

    ``mu_u + sum_v w(u,v) (r_vb - m_v) / sum_v |w(u,v)|`` over every train rater
    ``v`` of ``b`` (``u`` included when it rated ``b``), ``m_v`` being ``v``'s
    mean without ``b``; raters with no other rating are skipped.  Unknown user:
    3.0; no usable rater or zero weight sum: ``mu_u``.  Clamped to [1, 5].
    """
    pairs = pairs.select("user_id", "business_id").distinct()
    terms = _weighed(train, pairs, "user_id", "business_id", F.col("stars") - F.col("loo_mean"))
    means = rating_profiles(train, "user_id").select("user_id", F.col("mean_stars").alias("_mu"))
    raw = (F.when(F.col("_mu").isNull(), F.lit(DEFAULT_RATING))
           .when(F.coalesce(F.col("_den"), F.lit(0.0)) > 0,
                 F.col("_mu") + F.col("_num") / F.col("_den"))
           .otherwise(F.col("_mu")))
    return (pairs.join(means, "user_id", "left")
            .join(terms, ["user_id", "business_id"], "left")
            .select("user_id", "business_id", _clamp(raw).alias("prediction")))


def predict_item_cf(train: DataFrame, pairs: DataFrame, min_weight: float = 0.1) -> DataFrame:
    """Item-based prediction for each distinct test pair.

    ``sum_j w(b,j) r_uj / sum_j |w(b,j)|`` over the businesses ``j`` the user
    rated with ``w(b,j) > min_weight`` (``b`` included), on raw stars.  Unknown
    business: 3.0; unknown user or no qualifying ``j``: ``mu_b``.  Clamped to [1, 5].
    """
    pairs = pairs.select("user_id", "business_id").distinct()
    terms = _weighed(train, pairs, "business_id", "user_id", F.col("stars"), min_weight)
    means = (rating_profiles(train, "business_id")
             .select("business_id", F.col("mean_stars").alias("_mu")))
    raw = (F.when(F.col("_mu").isNull(), F.lit(DEFAULT_RATING))
           .when(F.coalesce(F.col("_den"), F.lit(0.0)) > 0, F.col("_num") / F.col("_den"))
           .otherwise(F.col("_mu")))
    return (pairs.join(means, "business_id", "left")
            .join(terms, ["user_id", "business_id"], "left")
            .select("user_id", "business_id", _clamp(raw).alias("prediction")))


def id_indexes(raw_train: DataFrame, raw_test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense 0..n-1 numbering of users and businesses of train and test together.

    Header rows are excluded; rows with NULL stars still contribute their ids.
    """
    both = (drop_header_rows(raw_train).select("user_id", "business_id")
            .unionByName(drop_header_rows(raw_test).select("user_id", "business_id")))
    users = dense_index(both, "user_id", "user_index")
    businesses = dense_index(both, "business_id", "business_index")
    return users, businesses


def bias_baseline(train: DataFrame, damping: float = 5.0) -> tuple[float, DataFrame, DataFrame]:
    """Global mean plus damped user and business offsets (sums shrunk by ``damping``).

    Returns ``(mu, user_bias, business_bias)``; both bias frames are grouped
    aggregates (one row per id).
    """
    mu = train.agg(F.avg("stars")).first()[0] or 0.0
    user_bias = (train.groupBy("user_id")
                 .agg((F.sum(F.col("stars") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(damping)))
                      .alias("_bu")))
    business_bias = (train.join(user_bias, "user_id")
                     .groupBy("business_id")
                     .agg((F.sum(F.col("stars") - F.lit(mu) - F.col("_bu"))
                           / (F.count(F.lit(1)) + F.lit(damping))).alias("_bb")))
    return mu, user_bias, business_bias


def predict_als(train: DataFrame, pairs: DataFrame, users: DataFrame, businesses: DataFrame,
                rank: int = 5, max_iter: int = 5, reg: float = 0.1,
                cold_start: float = ALS_COLD_START, seed: int | None = None,
                baseline: bool = True) -> DataFrame:
    """Explicit-feedback ALS predictions for the test pairs, not clamped.

    With ``baseline`` (the default) the factors model what a global mean and
    damped user / business offsets leave over, and the prediction adds the
    baseline back; on sparse rating files (a few ratings per user) plain ALS at
    rank 5 overfits badly, while the baselined model keeps the same rank,
    iterations and regularisation.  ``baseline=False`` fits the raw stars.
    Pairs whose user or business has no train rating get ``cold_start``.
    ``seed`` defaults to a random one, so runs differ as ALS runs do.
    """
    from pyspark.ml.recommendation import ALS

    def encode(df):
        return df.join(users, "user_id").join(businesses, "business_id")

    rated = train.select("user_id", "business_id", "stars")
    if baseline:
        mu, user_bias, business_bias = bias_baseline(rated)
        offset = F.lit(mu) + F.col("_bu") + F.col("_bb")
        rated = (rated.join(user_bias, "user_id").join(business_bias, "business_id")
                 .withColumn("stars", F.col("stars") - offset))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_index",
              itemCol="business_index", ratingCol="stars", coldStartStrategy="nan",
              seed=seed if seed is not None else random.randrange(1 << 30))
    model = als.fit(encode(rated))
    pairs = pairs.select("user_id", "business_id").distinct()
    scored = model.transform(encode(pairs)).withColumn(
        "_p", F.nanvl(F.col("prediction").cast("double"), F.lit(float("nan"))))
    if baseline:
        scored = (scored.join(user_bias, "user_id").join(business_bias, "business_id")
                  .withColumn("_p", F.col("_p") + offset))
    prediction = F.nanvl(F.col("_p"), F.lit(cold_start))
    return (pairs.join(scored.select("user_id", "business_id", prediction.alias("_p")),
                       ["user_id", "business_id"], "left")
            .select("user_id", "business_id",
                    F.coalesce("_p", F.lit(cold_start)).alias("prediction")))


def prediction_error(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """RMSE of predictions against held-out stars (pairs without stars left out).

    ``truth`` comes from ``test_pairs``: user_id, business_id, stars, cold_user,
    cold_business.  Returns n, rmse, cold_n, warm_n and warm_rmse in one row.
    """
    scored = (predictions.join(truth.where(F.col("stars").isNotNull()),
                               ["user_id", "business_id"])
              .withColumn("_sq", F.pow(F.col("prediction") - F.col("stars"), 2))
              .withColumn("_cold", F.col("cold_user") | F.col("cold_business")))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg("_sq")).alias("rmse"),
        F.count_if("_cold").alias("cold_n"),
        F.count_if(~F.col("_cold")).alias("warm_n"),
        F.sqrt(F.avg(F.when(~F.col("_cold"), F.col("_sq")))).alias("warm_rmse"))
