"""Itemset mining against brute force, on sf0.01 tables and hand-sized baskets."""

import math

import pytest
from critiq.plans import catalog
from tests import brute
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def clean_pairs():
    con = duck("sf0.01")
    return con.execute("SELECT DISTINCT user_id, business_id FROM interactions "
                       "WHERE user_id IS DISTINCT FROM 'user_id' AND business_id IS NOT NULL"
                       ).fetchall()


def _as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def test_frequent_business_sets_match_brute_force(spark, clean_pairs):
    baskets = brute.baskets_from(clean_pairs)
    support = math.ceil(0.005 * len(baskets))
    got = _as_dict(catalog.frequent_business_sets_report(spark, data_dir("sf0.01")))
    assert got == brute.frequent_itemsets(baskets, support)


def test_frequent_user_sets_match_brute_force(spark, clean_pairs):
    baskets = brute.baskets_from(clean_pairs, key_first=False)
    got = _as_dict(catalog.frequent_user_sets_report(spark, data_dir("sf0.01"), 3))
    assert got == brute.frequent_itemsets(baskets, 3)


def test_user_sets_shared_by_two_businesses_count_by_default(spark):
    clean = catalog.interaction_rows_cleaned(spark, data_dir("sf0.001")).collect()
    baskets = brute.baskets_from([(r.user_id, r.business_id) for r in clean], key_first=False)
    assert len(baskets) <= 400
    got = _as_dict(catalog.frequent_user_sets_report(spark, data_dir("sf0.001")))
    assert got == brute.frequent_itemsets(baskets, 2)


def test_son_candidates_contain_frequent_and_supports_are_exact(spark, clean_pairs):
    d = data_dir("sf0.01")
    baskets = brute.baskets_from(clean_pairs)
    support = 12
    counted = catalog.candidate_itemset_support(spark, d).collect()
    for row in counted:
        items = set(row["items"])
        assert row["support"] == sum(1 for b in baskets if items <= b)
        assert row["frequent"] == (row["support"] >= support)
    frequent = brute.frequent_itemsets(baskets, support)
    assert {tuple(r["items"]) for r in counted} >= set(frequent)
    cands = {tuple(r["items"]) for r in catalog.son_candidate_itemsets(spark, d).collect()}
    assert cands == {tuple(r["items"]) for r in counted}


def test_per_state_itemsets_match_brute_force(spark):
    con = duck("sf0.01")
    rows = con.execute(
        "SELECT DISTINCT b.state, i.user_id, i.business_id FROM interactions i "
        "JOIN businesses b USING (business_id) WHERE i.user_id IS DISTINCT FROM 'user_id' "
        "AND b.state IS NOT NULL").fetchall()
    by_state = {}
    for state, user, business in rows:
        by_state.setdefault(state, []).append((user, business))
    truth = {}
    for state, pairs in by_state.items():
        baskets = brute.baskets_from(pairs)
        support = max(2, math.ceil(0.005 * len(baskets)))
        for items, count in brute.frequent_itemsets(baskets, support).items():
            truth[(state, items)] = count
    got = {(r.state, tuple(r["items"])): r.support
           for r in catalog.frequent_itemsets_per_state(spark, data_dir("sf0.01")).collect()}
    assert got == truth
from hypothesis import strategies as st

BASKETS = st.lists(st.sets(st.sampled_from("abcdefg"), min_size=1, max_size=5),
                   min_size=1, max_size=12)


def test_active_user_itemsets_match_brute_force(spark):
    con = duck("sf0.01")
    rows = con.execute("SELECT user_id, business_id FROM interactions "
                       "WHERE user_id IS DISTINCT FROM 'user_id' AND business_id IS NOT NULL"
                       ).fetchall()
    counts = {}
    for user, _ in rows:
        counts[user] = counts.get(user, 0) + 1
    kept = [(u, b) for u, b in rows if counts[u] > 5]
    baskets = brute.baskets_from(set(kept))
    support = max(3, math.ceil(0.005 * len(baskets)))
    got = _as_dict(catalog.qualified_user_itemsets_report(spark, data_dir("sf0.01")))
    assert got == brute.frequent_itemsets(baskets, support)


def test_itemsets_by_size_lists_the_frequent_sets(spark, clean_pairs):
    baskets = brute.baskets_from(clean_pairs)
    truth = brute.frequent_itemsets(baskets, math.ceil(0.005 * len(baskets)))
    rows = catalog.frequent_itemsets_by_size(spark, data_dir("sf0.01")).collect()
    for row in rows:
        expected = sorted(list(s) for s in truth if len(s) == row["size"])
        assert row["itemsets"] == expected and row["count"] == len(expected)
    assert sum(r["count"] for r in rows) == len(truth)
