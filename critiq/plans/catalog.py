"""Table-level queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``reviews``, ``businesses``, ``interactions``, ``rating_train``,
``rating_test``) and returns a DataFrame.  Parameters have defaults and can be
passed as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators import affinity, fairness, history, profiles, rivals
from critiq.operators import reviews as rv
from critiq.operators import graph as gr
from critiq.operators import itemsets as its
from critiq.operators import recommend as rc
from critiq.operators import similarity as sim
from critiq.operators import sketches
from critiq.session import cut_lineage, stored
from critiq.sources import readers
from critiq.streaming import jobs as sj


# ---------------------------------------------------------------- inputs

def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_reviews(spark, readers.table_path(tables_dir, "reviews"))


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_businesses(spark, readers.table_path(tables_dir, "businesses"))


def _current(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return rv.current_reviews(rv.with_text_length(_reviews(spark, tables_dir)), columns)


# ---------------------------------------------------------------- review analytics

def review_summary_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Counts, longest text, distinct users / businesses and top-k lists of current reviews, as one row."""
    cur = _current(spark, tables_dir,
                   ["user_id", "business_id", "stars", "useful", "text_length"])
    return rv.review_summary(cut_lineage(cur), k)


def useful_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current reviews marked useful at least once."""
    return rv.useful_review_count(_current(spark, tables_dir, ["useful"]))


def five_star_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current reviews rated exactly five stars."""
    return rv.star_review_count(_current(spark, tables_dir, ["stars"]), 5.0)


def longest_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest text length of current reviews, in code points."""
    return rv.longest_text_length(_current(spark, tables_dir, ["text_length"]))


def distinct_review_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct authors of current reviews."""
    return rv.distinct_count(_current(spark, tables_dir, ["user_id"]), "user_id",
                             "distinct_users")


def distinct_reviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct businesses named by current reviews."""
    return rv.distinct_count(_current(spark, tables_dir, ["business_id"]), "business_id",
                             "distinct_businesses")


def top_users_by_reviews(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k users with most current reviews, ranked (ties by id)."""
    return rv.top_by_count(_current(spark, tables_dir, ["user_id"]), "user_id", k)


def top_businesses_by_reviews(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k businesses with most current reviews, ranked (ties by id)."""
    return rv.top_by_count(_current(spark, tables_dir, ["business_id"]), "business_id", k)


def reviews_with_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current review of a listed business, with that business's state."""
    cur = _current(spark, tables_dir, ["user_id", "business_id", "stars"])
    return rv.reviews_with_state(cur, _businesses(spark, tables_dir))


def state_stars_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable stars per state as stored, ranked from the highest."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.state_average_stars(cur, _businesses(spark, tables_dir))


def top_states_by_stars(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-rated states of the state ranking."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.top_states(cur, _businesses(spark, tables_dir), k)


def orphan_review_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses named by reviews but missing from the directory, with counts and dates."""
    cur = _current(spark, tables_dir, ["business_id", "date"])
    return rv.orphan_review_businesses(cur, _businesses(spark, tables_dir))


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: current reviews, mean usable stars, vote totals, first and last dates."""
    cur = _current(spark, tables_dir,
                   ["business_id", "stars", "useful", "funny", "cool", "date"])
    return rv.business_review_stats(cur)


def top_businesses_per_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per state, the k businesses with most current reviews."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.top_businesses_per_state(cur, _businesses(spark, tables_dir), k)


def state_city_review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts and mean stars per (state, city), per state and overall."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.state_city_review_rollup(cur, _businesses(spark, tables_dir))


def monthly_state_average_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable stars per state and UTC month of writing."""
    cur = _current(spark, tables_dir, ["business_id", "stars", "date"])
    return rv.monthly_state_average_stars(cur, _businesses(spark, tables_dir))


def state_five_star_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: reviews with usable stars, five-star ones and their share."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.state_five_star_share(cur, _businesses(spark, tables_dir))


def user_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: current reviews, vote totals and mean text length."""
    cur = _current(spark, tables_dir, ["user_id", "useful", "funny", "cool", "text_length"])
    return rv.user_vote_totals(cur)


def review_star_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose stars changed between their first and latest version."""
    return rv.review_star_revisions(
        _reviews(spark, tables_dir).select("review_id", "stars", "ingested_at"))


def review_records_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review records (re-deliveries collapsed); invalid ones go to quarantine."""
    from critiq.plans.jobs import validate_reviews_job
    from critiq.session import scratch_path
    out = scratch_path(spark, "validated")
    return validate_reviews_job(spark, f"{tables_dir}/reviews.parquet", f"{out}/valid",
                                f"{out}/quarantine")


def current_reviews_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole feed into an empty review table and read it back."""
    from critiq.plans.jobs import upsert_reviews
    from critiq.session import scratch_path
    feed = _reviews(spark, tables_dir)
    table = scratch_path(spark, "review-table")
    return upsert_reviews(spark, table, feed)


def review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every review with its period of validity, merged into an empty history."""
    from critiq.plans.jobs import merge_review_history
    from critiq.session import scratch_path
    return merge_review_history(spark, scratch_path(spark, "review-history"), _reviews(spark, tables_dir))


def rating_shown_at_writing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each review, the stars that its business showed when the author wrote it."""
    return history.rating_shown_at_writing(_reviews(spark, tables_dir))


def adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per business, corrected for lenient reviewers and few reviews."""
    return fairness.adjusted_ratings(_current(spark, tables_dir, ["user_id", "business_id", "stars"]))


def business_keyword_profiles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that set each business's reviews apart from those of the others."""
    return profiles.keyword_profiles(_current(spark, tables_dir, ["business_id", "text"]), k)


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who began reviewing in a month, how many reviewed in each later month."""
    return profiles.retention_cohorts(_current(spark, tables_dir, ["user_id", "date"]))


def nearest_rival_businesses(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each open business, the nearest open ones that share a category with it."""
    return rivals.nearest_rivals(_businesses(spark, tables_dir), k)


# ---------------------------------------------------------------- sketches

def approx_distinct_users_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business (exact for small counts)."""
    cur = _current(spark, tables_dir, ["business_id", "user_id"])
    return sketches.approx_distinct_users_per_business(cur)


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate text-length quartiles and 99th percentile per star value."""
    cur = _current(spark, tables_dir, ["stars", "text_length"])
    return sketches.approx_review_length_quantiles(cur)


def approx_heavy_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses holding at least 1% of current reviews."""
    cur = _current(spark, tables_dir, ["business_id"])
    return sketches.heavy_businesses(cur, 0.01)


# ---------------------------------------------------------------- ratings and prediction

def _raw_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_ratings(spark, readers.table_path(tables_dir, "rating_train"))


def _raw_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_ratings(spark, readers.table_path(tables_dir, "rating_test"))


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.clean_ratings(_raw_train(spark, tables_dir))


def _prediction_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned training ratings and test pairs, stored because predictions read them many times."""
    pairs = rc.distinct_test_pairs(_raw_test(spark, tables_dir))
    return stored(_train(spark, tables_dir), "ratings"), stored(pairs, "test-pairs")


def rating_rows_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings without header rows or missing stars, one per pair (highest stars)."""
    return _train(spark, tables_dir)


def test_pairs_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs to score with held-out stars and cold-start flags."""
    return readers.test_pairs(_raw_test(spark, tables_dir), _train(spark, tables_dir))


def user_dense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of train and test numbered 0..n-1 in id order."""
    users, _ = rc.id_indexes(_raw_train(spark, tables_dir), _raw_test(spark, tables_dir))
    return users


def business_dense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses of train and test numbered 0..n-1 in id order."""
    _, businesses = rc.id_indexes(_raw_train(spark, tables_dir), _raw_test(spark, tables_dir))
    return businesses


def user_rating_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of training ratings and their mean."""
    return rc.rating_profiles(_train(spark, tables_dir), "user_id")


def business_rating_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: number of training ratings and their mean."""
    return rc.rating_profiles(_train(spark, tables_dir), "business_id")


def centered_train_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training rating with its user's count, mean, deviation and leave-one-out mean."""
    return (rc.centered_ratings(_train(spark, tables_dir), "user_id")
            .select("user_id", "business_id", "stars",
                    F.col("count").alias("user_count"), F.col("mean").alias("user_mean"),
                    "deviation", "loo_mean"))


def user_pair_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity weights between test users and the raters of their test businesses."""
    pairs = rc.distinct_test_pairs(_raw_test(spark, tables_dir))
    return rc.user_pair_weights(_train(spark, tables_dir), pairs)


def business_pair_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity weights between test businesses and the businesses their users rated."""
    pairs = rc.distinct_test_pairs(_raw_test(spark, tables_dir))
    return rc.business_pair_weights(_train(spark, tables_dir), pairs)


def user_cf_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based neighbourhood predictions for every distinct test pair."""
    train, pairs = _prediction_inputs(spark, tables_dir)
    return rc.predict_user_cf(train, pairs)


def item_cf_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based neighbourhood predictions for every distinct test pair."""
    train, pairs = _prediction_inputs(spark, tables_dir)
    return rc.predict_item_cf(train, pairs)


def rating_prediction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the user-based and item-based predictions against held-out stars."""
    train, pairs = _prediction_inputs(spark, tables_dir)
    truth = stored(readers.test_pairs(_raw_test(spark, tables_dir), train), "held-out-stars")
    methods = [("user_cf", rc.predict_user_cf(train, pairs)),
               ("item_cf", rc.predict_item_cf(train, pairs))]
    out = None
    for name, predictions in methods:
        row = (rc.prediction_error(predictions, truth)
               .select(F.lit(name).alias("method"), "n", "rmse", "cold_n"))
        out = row if out is None else out.unionByName(row)
    return out


def _als_predictions(spark: SparkSession, tables_dir: str, seed: int | None = None):
    raw_train, raw_test = _raw_train(spark, tables_dir), _raw_test(spark, tables_dir)
    users, businesses = rc.id_indexes(raw_train, raw_test)
    train = readers.clean_ratings(raw_train)
    pairs = rc.distinct_test_pairs(raw_test)
    return rc.predict_als(train, pairs, users, businesses, seed=seed), train, raw_test


def als_rating_predictions(spark: SparkSession, tables_dir: str,
                           seed: int | None = None) -> DataFrame:
    """ALS predictions for every distinct test pair, 3.7 for cold pairs."""
    predictions, _, _ = _als_predictions(spark, tables_dir, seed)
    return predictions


def als_test_rmse(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Held-out RMSE of the ALS predictions, overall and on warm pairs."""
    predictions, train, raw_test = _als_predictions(spark, tables_dir, seed)
    truth = readers.test_pairs(raw_test, train)
    return rc.prediction_error(predictions, truth).select("n", "warm_n", "rmse", "warm_rmse")


# ---------------------------------------------------------------- interactions and itemsets

def _raw_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_interactions(spark, readers.table_path(tables_dir, "interactions"))


def _clean_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.clean_interactions(_raw_interactions(spark, tables_dir))


def _user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return its.basket_items(_clean_interactions(spark, tables_dir), "user_id", "business_id")


def _business_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return its.basket_items(_clean_interactions(spark, tables_dir), "business_id", "user_id")


def _as_report(itemsets: DataFrame) -> DataFrame:
    return itemsets.select("items", "size", "support")


def interaction_rows_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, business) pairs without header rows or truncated lines."""
    return _clean_interactions(spark, tables_dir)


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per user: the sorted set of businesses visited."""
    return its.build_baskets(_clean_interactions(spark, tables_dir), "user_id", "business_id")


def business_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per business: the sorted set of its visitors."""
    return its.build_baskets(_clean_interactions(spark, tables_dir), "business_id", "user_id")


def qualified_user_baskets(spark: SparkSession, tables_dir: str,
                           threshold: int = 5) -> DataFrame:
    """Baskets of users with more than ``threshold`` interaction rows (repeats counted)."""
    rows = (readers.drop_header_rows(_raw_interactions(spark, tables_dir))
            .where(F.col("business_id").isNotNull()))
    return its.qualified_baskets(rows, threshold)


def basket_item_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business of the user baskets with its support."""
    return (its.item_universe(_user_pairs(spark, tables_dir))
            .select(F.col("item").alias("business_id"), "support"))


def son_candidate_itemsets(spark: SparkSession, tables_dir: str, support: int = 12,
                           n_chunks: int = 4) -> DataFrame:
    """Itemsets frequent within at least one chunk of the user baskets."""
    return its.son_candidates(_user_pairs(spark, tables_dir), support, n_chunks)


def candidate_itemset_support(spark: SparkSession, tables_dir: str,
                              support: int = 12, n_chunks: int = 4) -> DataFrame:
    """Exact support of every chunk candidate over all user baskets."""
    counted, _ = its.son_frequent_itemsets(_user_pairs(spark, tables_dir), support, n_chunks)
    return counted.withColumn("frequent", F.col("support") >= F.lit(support))


def frequent_business_sets_report(spark: SparkSession, tables_dir: str,
                                  support: int | None = None) -> DataFrame:
    """Every set of businesses visited together by at least ``support`` users."""
    pairs = _user_pairs(spark, tables_dir)
    s = support if support is not None else its.default_support(pairs)
    _, frequent = its.son_frequent_itemsets(pairs, s, 1)
    return _as_report(frequent)


def frequent_user_sets_report(spark: SparkSession, tables_dir: str,
                              support: int | None = None) -> DataFrame:
    """Every set of users who share at least ``support`` businesses."""
    pairs = _business_pairs(spark, tables_dir)
    s = support if support is not None else its.default_support(pairs, floor=2)
    _, frequent = its.son_frequent_itemsets(pairs, s, 1)
    return _as_report(frequent)


def qualified_user_itemsets_report(spark: SparkSession, tables_dir: str, threshold: int = 5,
                                   support: int = 3) -> DataFrame:
    """Frequent business sets over the baskets of active users only."""
    rows = (readers.drop_header_rows(_raw_interactions(spark, tables_dir))
            .where(F.col("business_id").isNotNull()))
    qualified = its.qualified_keys(rows, threshold).select("user_id")
    pairs = its.basket_items(rows.join(qualified, "user_id", "left_semi"),
                             "user_id", "business_id")
    _, frequent = its.son_frequent_itemsets(pairs, support, 1)
    return _as_report(frequent)


def frequent_itemsets_by_size(spark: SparkSession, tables_dir: str,
                              support: int | None = None) -> DataFrame:
    """The frequent business sets grouped by size, each group sorted."""
    return its.itemsets_by_size(frequent_business_sets_report(spark, tables_dir, support))


def frequent_itemsets_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, user baskets of that state's businesses mined at max(2, ceil(0.5% of baskets))."""
    directory = (_businesses(spark, tables_dir).select("business_id", "state")
                 .where(F.col("state").isNotNull()))
    rows = _clean_interactions(spark, tables_dir).join(directory, "business_id")
    pairs = rows.select("state", F.col("user_id").alias("basket"),
                        F.col("business_id").alias("item"))
    thresholds = (pairs.groupBy("state").agg(F.count_distinct("basket").alias("_n"))
                  .select("state", F.greatest(F.lit(2), F.ceil(F.col("_n") * 5 / 1000))
                          .cast("long").alias("min_support")))
    return its.apriori(pairs, thresholds, ["state"])


def business_association_rules(spark: SparkSession, tables_dir: str, support: int | None = None,
                               min_confidence: float = 0.5) -> DataFrame:
    """Which business a user is likely to visit, given the businesses already visited.

    ``support`` is a number of users, by default a thousandth of them but 2 at least.
    """
    pairs = stored(_user_pairs(spark, tables_dir), "baskets")
    baskets = pairs.select("basket").distinct().count()
    least = support if support is not None else max(2, -(-baskets // 1000))
    return affinity.association_rules(cut_lineage(its.apriori(pairs, least)), baskets, min_confidence)


def business_recommendations_per_user(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Table of the open businesses that fit each user's visits best, without those visited."""
    offered = _businesses(spark, tables_dir).where(F.col("is_open") == 1)
    return stored(affinity.recommendations(_clean_interactions(spark, tables_dir), offered, k),
                  "recommendations")


# ---------------------------------------------------------------- set similarity

def _business_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.set_members(_clean_interactions(spark, tables_dir), "business_id", "user_id")


def _named_pairs(df: DataFrame) -> DataFrame:
    return (df.withColumnRenamed("set_1", "business_id_1")
            .withColumnRenamed("set_2", "business_id_2"))


def business_minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-hash signature of each business's visitor set (fixed linear family)."""
    signatures = sim.minhash_signatures(_business_members(spark, tables_dir), "linear")
    return signatures.select(F.col("set").alias("business_id"), "signature")


def lsh_band_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band buckets shared by at least two businesses."""
    signatures = sim.minhash_signatures(_business_members(spark, tables_dir), "linear")
    return sim.lsh_buckets(signatures).select(
        F.col("band").cast("int"), F.col("key")[0].alias("h0"), F.col("key")[1].alias("h1"),
        F.col("sets").alias("business_ids"), F.col("size").cast("int"))


def lsh_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business pairs sharing at least one band bucket, with the number of shared bands."""
    signatures = sim.minhash_signatures(_business_members(spark, tables_dir), "linear")
    return _named_pairs(sim.lsh_candidate_pairs(signatures))


def exact_similar_business_pairs(spark: SparkSession, tables_dir: str,
                                 threshold: float = 0.5) -> DataFrame:
    """Every business pair with visitor Jaccard at least ``threshold``, found exactly."""
    pairs = sim.set_similarity_join(_business_members(spark, tables_dir), threshold)
    union = F.col("size_1") + F.col("size_2") - F.col("common")
    return _named_pairs(pairs.select("set_1", "set_2", "common",
                                     (F.col("common") / union).alias("similarity")))


def lsh_recall_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Recall and precision of the linear-family LSH against the exact pairs."""
    members = cut_lineage(_business_members(spark, tables_dir))
    truth = sim.set_similarity_join(members, threshold)
    candidates = cut_lineage(sim.lsh_candidate_pairs(sim.minhash_signatures(members, "linear")))
    found = sim.verified_pairs(members, candidates, threshold)
    counts = (truth.agg(F.count(F.lit(1)).alias("true_pairs"))
              .crossJoin(candidates.agg(F.count(F.lit(1)).alias("candidate_pairs")))
              .crossJoin(found.agg(F.count(F.lit(1)).alias("found_pairs"))))
    return counts.select(
        "true_pairs", "candidate_pairs", "found_pairs",
        F.try_divide(F.col("found_pairs"), F.col("true_pairs")).alias("recall"),
        F.try_divide(F.col("found_pairs"), F.col("candidate_pairs")).alias("precision"))


def similar_businesses_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                              bands: int = 51, rows: int = 2) -> DataFrame:
    """Business pairs with visitor Jaccard at least ``threshold``, found through LSH."""
    members = _business_members(spark, tables_dir)
    return _named_pairs(sim.similar_pairs(members, threshold, bands, rows))


# ---------------------------------------------------------------- co-visit graph

GRAPH_THRESHOLD = 3


def _graph(spark: SparkSession, tables_dir: str, threshold: int):
    edges = gr.cooccurrence_edges(_clean_interactions(spark, tables_dir), threshold)
    coded, index = gr.index_graph(edges)
    return coded, index


def _edge_ids(df: DataFrame, index: DataFrame) -> DataFrame:
    return gr.decode(df, index, {"a": "user_id_1", "b": "user_id_2"})


def user_cooccurrence_edges(spark: SparkSession, tables_dir: str,
                            threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Co-visit graph edges: user pairs sharing at least ``threshold`` businesses."""
    edges = gr.cooccurrence_edges(_clean_interactions(spark, tables_dir), threshold)
    return edges.select(F.col("src").alias("user_id_1"), F.col("dst").alias("user_id_2"),
                        "shared")


def user_graph_adjacency(spark: SparkSession, tables_dir: str,
                         threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Each co-visit graph vertex with its sorted neighbours and degree."""
    edges = gr.cooccurrence_edges(_clean_interactions(spark, tables_dir), threshold)
    both = gr.directed(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (both.groupBy(F.col("src").alias("user_id"))
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbours"), F.count(F.lit(1)).alias("degree")))


def shortest_path_counts(spark: SparkSession, tables_dir: str,
                         threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Hop distance and number of shortest paths for every connected vertex pair."""
    coded, index = _graph(spark, tables_dir, threshold)
    paths = gr.shortest_path_counts(coded)
    return gr.decode(paths, index, {"root": "root_id", "target": "target_id"}).select(
        F.col("root_id").alias("root"), F.col("target_id").alias("target"),
        F.col("distance").cast("int"), "paths")


def _scores(spark: SparkSession, tables_dir: str, threshold: int):
    coded, index = _graph(spark, tables_dir, threshold)
    return cut_lineage(gr.edge_betweenness(coded)), index


def betweenness_report(spark: SparkSession, tables_dir: str,
                       threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Edge betweenness of the co-visit graph, ranked."""
    scores, index = _scores(spark, tables_dir, threshold)
    return _edge_ids(gr.rank_edges(scores), index).select(
        "user_id_1", "user_id_2", "betweenness", "rank")


def remove_top_betweenness_edge(spark: SparkSession, tables_dir: str,
                                threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """The co-visit graph without its edge of highest betweenness."""
    scores, index = _scores(spark, tables_dir, threshold)
    return _edge_ids(gr.remove_top_edge(scores, scores), index).select(
        "user_id_1", "user_id_2", "betweenness")


def _vertex_ids(df: DataFrame, index: DataFrame) -> DataFrame:
    labelled = gr.decode(df, index, {"v": "user_id"})
    return gr.decode(labelled.withColumnRenamed("component", "_c"), index, {"_c": "community"})


def user_graph_components(spark: SparkSession, tables_dir: str,
                          threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Connected components of the co-visit graph, labelled by least member."""
    coded, index = _graph(spark, tables_dir, threshold)
    return _vertex_ids(gr.connected_components(coded), index).select(
        "user_id", F.col("community").alias("component"), "size")


def component_modularity(spark: SparkSession, tables_dir: str,
                         threshold: int = GRAPH_THRESHOLD) -> DataFrame:
    """Modularity of the co-visit graph's partition into its components."""
    coded, _ = _graph(spark, tables_dir, threshold)
    components = gr.connected_components(coded)
    if coded.isEmpty():
        return spark.createDataFrame([(0, 0, None)],
                                     "components bigint, edges bigint, modularity double")
    return (gr.modularity(coded, components.select("v", F.col("component").alias("community")))
            .select(F.col("communities").alias("components"), "edges", "modularity"))


# ---------------------------------------------------------------- streaming over the feed

def _stream_root(spark: SparkSession, name: str) -> str:
    from critiq.session import scratch_path
    return scratch_path(spark, name)


def review_feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed streamed into an append-only table, every distinct record once."""
    return sj.ingest_reviews(spark, readers.table_path(tables_dir, "reviews"),
                             _stream_root(spark, "ingest"))


def stream_business_running_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-business current review counts and mean stars."""
    return sj.business_running_stars(spark, readers.table_path(tables_dir, "reviews"),
                                     _stream_root(spark, "business-stars"))


def stream_state_stars_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-state current review counts and mean stars."""
    return sj.state_stars_live(spark, readers.table_path(tables_dir, "reviews"),
                               _businesses(spark, tables_dir), _stream_root(spark, "state-stars"))


def stream_daily_top_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily top ten businesses by newly counted reviews."""
    return sj.daily_top_businesses(spark, readers.table_path(tables_dir, "reviews"),
                                   _stream_root(spark, "daily-top"))


def stream_late_review_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-day review counts, late arrivals and greatest delay."""
    audit, _ = sj.late_review_audit(spark, readers.table_path(tables_dir, "reviews"),
                                    _stream_root(spark, "late-audit"))
    return audit


def stream_first_review_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming earliest review of each user."""
    return sj.first_review_per_user(spark, readers.table_path(tables_dir, "reviews"),
                                    _stream_root(spark, "first-review"))


def stream_hourly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming distinct reviews per hour of writing, up to a day late."""
    return sj.hourly_review_counts(spark, readers.table_path(tables_dir, "reviews"),
                                   _stream_root(spark, "hourly"))


def stream_watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly review counts behind an event-time watermark."""
    return sj.watermarked_hourly_counts(spark, readers.table_path(tables_dir, "reviews"),
                                        _stream_root(spark, "watermarked"))


# ---------------------------------------------------------------- directory clean-ups

def normalised_state_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable stars per trimmed, upper-cased state code, ranked."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.normalised_state_average_stars(cur, _businesses(spark, tables_dir))


def category_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business category: businesses, current reviews and mean stars."""
    cur = _current(spark, tables_dir, ["business_id", "stars"])
    return rv.category_review_stats(cur, _businesses(spark, tables_dir))


def business_directory_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business directory with trimmed names, normalised codes, category arrays and wifi."""
    return rv.clean_directory(_businesses(spark, tables_dir))
