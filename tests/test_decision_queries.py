"""Fair ratings, association rules, histories and rivals against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from critiq.operators import fairness, history, rivals
from critiq.plans import catalog, jobs
from critiq.sources.schemas import REVIEW_SCHEMA
from tests import brute
from tests.conftest import data_dir, spark_rows


def exact_ratings(rows, damping=5.0):
    """Solves the linear system of all users and businesses directly."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and 1 <= r[2] <= 5]
    users, shops = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean = sum(r[2] for r in rows) / len(rows)
    matrix, right = np.eye(len(users) + len(shops)) * damping, np.zeros(len(users) + len(shops))
    for user, shop, stars in rows:
        pair = [users[user], len(users) + shops[shop]]
        matrix[np.ix_(pair, pair)] += 1
        right[pair] += stars - mean
    merit = np.linalg.solve(matrix, right)[len(users):]
    return {shop: mean + merit[i] for shop, i in shops.items()}


def test_adjusted_ratings_solve_the_system(spark):
    current = catalog._current(spark, data_dir("sf0.01"), ["user_id", "business_id", "stars"])
    want = exact_ratings([(r.user_id, r.business_id, r.stars) for r in current.collect()])
    got = {r.business_id: r.adjusted_stars
           for r in catalog.adjusted_business_ratings(spark, data_dir("sf0.01")).collect()}
    assert got == pytest.approx(want, rel=1e-4)


def test_adjusted_ratings_of_few_or_no_rows(spark):
    schema = "user_id string, business_id string, stars double"
    rows = [("u", "a", 5.0), ("u", "a", 5.0), ("u", "b", 1.0), (None, "a", 1.0), ("v", "c", 6.0), ("v", "b", None)]
    got = {r.business_id: (r.rating_count, r.mean_stars, r.adjusted_stars)
           for r in fairness.adjusted_ratings(spark.createDataFrame(rows, schema)).collect()}
    want = exact_ratings(rows)
    assert {k: v[:2] for k, v in got.items()} == {"a": (2, 5.0), "b": (1, 1.0)}
    assert {k: v[2] for k, v in got.items()} == pytest.approx(want, abs=1e-4)
    assert fairness.adjusted_ratings(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([("u", "a", 3.0), ("v", "b", 3.0)], schema)
    assert {r.adjusted_stars for r in fairness.adjusted_ratings(same).collect()} == {3.0}


def test_rules_query_uses_every_user(spark):
    clean = catalog.interaction_rows_cleaned(spark, data_dir("sf0.001")).collect()
    baskets = brute.baskets_from([(r.user_id, r.business_id) for r in clean])
    support = brute.frequent_itemsets(baskets, max(2, math.ceil(len(baskets) / 1000)))
    want = {(tuple(x for x in items if x != y), y) for items, n in support.items() if len(items) > 1
            for y in items if 2 * n >= support[tuple(x for x in items if x != y)]}
    got = catalog.business_association_rules(spark, data_dir("sf0.001")).collect()
    assert {(tuple(r.antecedent), r.consequent) for r in got} == want


def day(number):
    return dt.datetime(2020, 1, 1, 12) + dt.timedelta(days=number)


def record(review, arrived, stars=3.0, business="b", written=0):
    return (review, "u", business, stars, 0, 0, 0, "made up", day(written), day(arrived))


def test_merging_in_any_order_gives_one_history(spark, tmp_root):
    records = [record("r", 1), record("r", 5, 4.0), record("r", 9), record("s", 2), record("s", 2)]
    whole = None
    for number, order in enumerate(itertools.permutations([records[:1], records[1:3], records[3:]])):
        table = f"{tmp_root}/history-{number}"
        for part in [*order, order[0]]:  # the first one again at the end
            rows = jobs.merge_review_history(spark, table, spark.createDataFrame(part, REVIEW_SCHEMA))
        whole = whole or spark_rows(rows)
        assert spark_rows(rows) == whole
    assert [(r.version, r.valid_from, r.valid_to) for r in rows.where("review_id = 'r'").orderBy("version").collect()
            ] == [(1, day(1), day(5)), (2, day(5), day(9)), (3, day(9), None)]


def test_shown_rating_counts_what_had_arrived(spark):
    rows = [record("old", 0, 5.0, written=-1), record("late", 7, 1.0, written=1),
            record("moved", 1, 2.0), record("moved", 4, 2.0, business="other"),
            record("same moment", 6, 4.0, written=6), record("asks", 9, 3.0, written=6),
            record("asks early", 9, None, written=3), record("odd", 1, 6.0, written=2)]
    got = {r.review_id: (r.shown_count, r.shown_mean) for r in
           history.rating_shown_at_writing(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    assert got["asks"] == got["same moment"] == (1, 5.0)
    assert got["asks early"] == (2, 3.5)
    assert got["old"] == (0, None) and got["odd"] == (2, 3.5) and got["late"] == (1, 5.0)


def test_rivals_across_the_date_line_and_at_the_poles(spark):
    rng = random.Random(5)
    rows = [(f"{i:03}", 1, rng.choice([90.0, -90.0, 0.0, rng.uniform(-90, 90)]),
             rng.choice([180.0, -180.0, 179.99, rng.uniform(-180, 180)]), rng.choice(["a", "b, a", " c,,c "]))
            for i in range(60)]
    rows += [(f"same{i:02}", 1, 10.0, 10.0, "a") for i in range(12)]
    rows += [("shut", 0, 10.0, 10.0, "a"), ("lost", 1, None, None, "a"), ("plain", 1, 10.0, 10.0, None)]
    schema = "business_id string, is_open int, latitude double, longitude double, categories string"
    usable = [(r[0], math.radians(r[2]), math.radians(r[3]), {c.strip() for c in r[4].split(",")} - {""})
              for r in rows if r[1] and r[2] is not None and r[4]]
    want = []
    for a, lat, lon, names in usable:
        near = []
        for b, lat_2, lon_2, others in usable:
            if a != b and names & others:
                half = (math.sin((lat_2 - lat) / 2) ** 2
                        + math.cos(lat) * math.cos(lat_2) * math.sin((lon_2 - lon) / 2) ** 2)
                near.append((round(2 * 6371 * math.asin(min(1, math.sqrt(half))), 3), b))
        want += [(a, rank, b) for rank, (_, b) in enumerate(sorted(near)[:5], 1)]
    found = rivals.nearest_rivals(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.business_id, r["rank"], r.rival_id) for r in found) == sorted(want)


def test_a_place_is_looked_for_in_eight_cells(spark):
    rng = random.Random(8)
    side, places = 4.0, [[rng.uniform(-20, 20) for _ in range(3)] for _ in range(200)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, x double, y double, z double")
    cells = {}
    for r in rivals.in_nearest_cells(rows, side).collect():
        cells.setdefault(r.id, set()).add((r._x, r._y, r._z))
    assert {len(c) for c in cells.values()} == {8}
    for i, a in enumerate(places):
        assert all(tuple(math.floor(v / side) for v in b) in cells[i] for b in places if math.dist(a, b) < side / 2)
