"""Review-feed queries against their reference SQL on the sf0.01 tables."""

import pytest

from critiq.operators import profiles
from critiq.plans import catalog, catalog_sql
from tests.conftest import data_dir, duck, duck_rows, spark_rows

REVIEW_QUERIES = [
    "useful_review_count", "five_star_review_count", "longest_review_text",
    "distinct_review_users", "distinct_reviewed_businesses", "top_users_by_reviews",
    "top_businesses_by_reviews", "reviews_with_state", "state_stars_report",
    "top_states_by_stars", "orphan_review_businesses", "business_review_stats",
    "top_businesses_per_state", "state_city_review_rollup", "monthly_state_average_stars",
    "state_five_star_share", "user_vote_totals", "review_star_revisions",
    "review_records_validated", "current_reviews_upsert", "normalised_state_stars",
    "category_review_stats", "business_directory_cleaned", "review_version_history",
    "rating_shown_at_writing", "user_retention_cohorts", "business_keyword_profiles",
    "nearest_rival_businesses", "business_recommendations_per_user",
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("name", REVIEW_QUERIES)
def test_matches_reference_sql(spark, con, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.01"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(con, sql)


@pytest.fixture(scope="module")
def odd_con():
    return duck("odd")


@pytest.mark.parametrize("name", REVIEW_QUERIES)
def test_odd_rows_match_reference_sql(spark, odd_con, name):
    df = getattr(catalog, name)(spark, data_dir("odd"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(odd_con, sql)


def test_words_stay_in_place_when_the_vocabulary_is_small(spark):
    reviews = spark.range(400).selectExpr(
        "concat('business', id) business_id",
        "array_join(transform(sequence(1, 60), i -> translate(string((id * 7 + i * i) % 300), '0123456789', 'abcdefghij')), ' ') text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        plan = profiles.keyword_profiles(reviews)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
