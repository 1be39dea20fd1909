"""Rating queries against their reference SQL, plus ALS properties."""

import math

import pytest

from critiq.plans import catalog, catalog_sql
from tests.conftest import data_dir, duck, duck_rows, spark_rows

RATING_QUERIES = [
    "rating_rows_cleaned", "test_pairs_cleaned", "user_dense_index", "business_dense_index",
    "user_rating_profiles", "business_rating_profiles", "centered_train_ratings",
    "user_pair_weights", "business_pair_weights", "user_cf_rating_predictions",
    "item_cf_rating_predictions", "rating_prediction_rmse",
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("name", RATING_QUERIES)
def test_matches_reference_sql(spark, con, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.01"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(con, sql)


def test_als_predictions_cover_every_pair(spark, con):
    rows = catalog.als_rating_predictions(spark, data_dir("sf0.01")).collect()
    pairs = con.execute("SELECT count(*) FROM (SELECT DISTINCT user_id, business_id "
                        "FROM rating_test WHERE user_id <> 'user_id')").fetchone()[0]
    assert len(rows) == pairs
    assert len({(r.user_id, r.business_id) for r in rows}) == pairs
    assert all(math.isfinite(r.prediction) for r in rows)
    cold = {(u, b) for u, b in con.execute(
        "SELECT DISTINCT user_id, business_id FROM rating_test t WHERE user_id <> 'user_id' "
        "AND (user_id NOT IN (SELECT user_id FROM rating_train WHERE stars IS NOT NULL) OR "
        "business_id NOT IN (SELECT business_id FROM rating_train WHERE stars IS NOT NULL "
        "AND user_id <> 'user_id'))").fetchall()}
    assert cold
    assert all(r.prediction == 3.7 for r in rows if (r.user_id, r.business_id) in cold)


def test_als_held_out_error(spark):
    row = catalog.als_test_rmse(spark, data_dir("sf0.01")).first()
    assert row.n > 0 and 0 < row.warm_n <= row.n
    assert row.warm_rmse <= 1.5


@pytest.mark.parametrize("name", RATING_QUERIES)
def test_odd_rows_match_reference_sql(spark, name):
    df = getattr(catalog, name)(spark, data_dir("odd"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(duck("odd"), sql)
