"""Plan shape: pruned scans, map-side reduction, no per-row Python, no cartesian products."""

import re

import pytest

from critiq.plans import catalog
from tests.conftest import data_dir

PLAN_QUERIES = [
    "review_summary_report", "state_stars_report", "top_businesses_per_state",
    "state_city_review_rollup", "user_vote_totals", "business_review_stats",
    "approx_distinct_users_per_business", "user_cf_rating_predictions",
    "item_cf_rating_predictions", "business_minhash_signatures", "lsh_candidate_pairs",
    "exact_similar_business_pairs", "user_cooccurrence_edges",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_row_at_a_time_python_or_cartesian(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_current_reviews_limit_one_row_per_review_before_the_shuffle(spark):
    plan = _plan(catalog.state_stars_report(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(catalog.state_stars_report(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    assert all("text:" not in s and "useful:" not in s for s in schemas)


def test_same_result_at_other_partition_counts(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = {}
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows[parts] = sorted(map(tuple, catalog.user_dense_index(
                spark, data_dir("sf0.01")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows["3"] == rows["11"]


def test_business_totals_combine_map_side(spark):
    plan = _plan(catalog.state_stars_report(spark, data_dir("sf0.01")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_signatures_combine_map_side(spark):
    plan = _plan(catalog.business_minhash_signatures(spark, data_dir("sf0.01")))
    assert "partial_min" in plan


@pytest.mark.parametrize("name", ["longest_review_text", "user_vote_totals",
                                  "approx_review_length_quantiles"])
def test_shuffles_carry_text_lengths_not_texts(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.01")))
    above_scan = plan[:plan.rindex("Exchange")]
    assert re.search(r"text_length#", above_scan)
    assert not re.search(r"\btext#", above_scan)


def test_the_summary_reads_the_feed_once(spark):
    plan = _plan(catalog.review_summary_report(spark, data_dir("sf0.01")))
    assert "FileScan" not in plan  # the narrow current reviews are materialised before


@pytest.mark.parametrize("name", ["user_cf_rating_predictions", "item_cf_rating_predictions",
                                  "rating_prediction_rmse"])
def test_predictions_clean_the_ratings_once(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.01")))
    assert "rating_train.parquet" not in plan  # only the stored, cleaned ratings are read
    assert "rating_test.parquet" not in plan
