"""Set-similarity queries against reference SQL, brute force and hand-sized sets."""

import pytest
from critiq.plans import catalog, catalog_sql
from tests.conftest import data_dir, duck, duck_rows, spark_rows

SQL_QUERIES = [
    "interaction_rows_cleaned", "user_baskets", "business_baskets", "qualified_user_baskets",
    "basket_item_universe", "business_minhash_signatures", "lsh_band_buckets",
    "lsh_candidate_pairs", "exact_similar_business_pairs",
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_reference_sql(spark, con, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.01"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(con, sql)


def test_report_has_no_false_positives_and_high_recall(spark, con):
    got = {(r.business_id_1, r.business_id_2): r.similarity
           for r in catalog.similar_businesses_report(spark, data_dir("sf0.01")).collect()}
    truth = {(a, b): s for a, b, _, s in
             con.execute(catalog_sql.EXACT_SIMILAR_BUSINESS_PAIRS_SQL).fetchall()}
    assert truth
    assert all(pair in truth and abs(truth[pair] - s) < 1e-12 for pair, s in got.items())
    assert len(got) >= 0.99 * len(truth)


def test_recall_report_is_consistent(spark, con):
    row = catalog.lsh_recall_report(spark, data_dir("sf0.01")).first()
    truth = len(con.execute(catalog_sql.EXACT_SIMILAR_BUSINESS_PAIRS_SQL).fetchall())
    candidates = len(con.execute(catalog_sql.LSH_CANDIDATE_PAIRS_SQL).fetchall())
    assert row.true_pairs == truth and row.candidate_pairs == candidates
    assert row.found_pairs <= truth
    assert row.recall == pytest.approx(row.found_pairs / truth)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_odd_rows_match_reference_sql(spark, name):
    df = getattr(catalog, name)(spark, data_dir("odd"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(duck("odd"), sql)
from hypothesis import strategies as st

SETS = st.dictionaries(st.sampled_from([f"s{i}" for i in range(8)]),
                       st.sets(st.integers(0, 9), min_size=1, max_size=7), min_size=2)
