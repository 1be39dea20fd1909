"""Approximate queries within their error bounds; the review summary against DuckDB."""

import math

import pytest

from critiq.plans import catalog, catalog_sql
from tests.conftest import data_dir, duck

CURRENT = catalog_sql._CURRENT


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale(request):
    return request.param


def test_distinct_users_within_bounds(spark, scale):
    con = duck(scale)
    truth = dict(con.execute(CURRENT + "SELECT business_id, count(DISTINCT user_id) FROM cur "
                             "WHERE business_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.business_id: r.distinct_users for r in
           catalog.approx_distinct_users_per_business(spark, data_dir(scale)).collect()}
    assert set(got) == set(truth)
    errors = []
    for business, exact in truth.items():
        if exact <= 100:
            assert got[business] == exact
        else:
            errors.append(abs(got[business] - exact) / exact)
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)


def test_length_quantiles_within_rank_tolerance(spark, scale):
    con = duck(scale)
    rows = catalog.approx_review_length_quantiles(spark, data_dir(scale)).collect()
    assert rows
    for row in rows:
        lengths = sorted(v for (v,) in con.execute(
            CURRENT + "SELECT length(text) FROM cur WHERE text IS NOT NULL AND stars = ?",
            [row.stars]).fetchall())
        n = len(lengths)
        assert row.n == n
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = lengths.index(value) + 1
            hi = n - lengths[::-1].index(value)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_heavy_businesses(spark, scale):
    con = duck(scale)
    counts = dict(con.execute(CURRENT + "SELECT business_id, count(*) FROM cur "
                              "WHERE business_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.business_id: r for r in catalog.approx_heavy_businesses(spark, data_dir(scale)).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[b] >= 0.009 * total for b in got)
    assert all(abs(r.review_count - counts[b]) <= 0.001 * total for b, r in got.items())


def test_review_summary_matches_duckdb(spark):
    con = duck("sf0.01")
    row = catalog.review_summary_report(spark, data_dir("sf0.01")).first()
    useful, five, longest, users, businesses = con.execute(
        CURRENT + "SELECT count(*) FILTER (WHERE useful > 0), count(*) FILTER (WHERE stars = 5),"
        " coalesce(max(length(text)), 0), count(DISTINCT user_id), count(DISTINCT business_id)"
        " FROM cur").fetchone()
    assert (row.useful_count, row["5_stars_rating"], row.longest_characters,
            row.distinct_users, row.distinct_business) == (useful, five, longest, users, businesses)
    top_users = con.execute(CURRENT + "SELECT user_id, count(*) FROM cur WHERE user_id IS NOT "
                            "NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20").fetchall()
    assert [(s.id, s["count"]) for s in row.top_20_users] == top_users
    top_businesses = con.execute(CURRENT + "SELECT business_id, count(*) FROM cur WHERE "
                                 "business_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
                                 ).fetchall()
    assert [(s.id, s["count"]) for s in row.top_20_businesses] == top_businesses
