"""Hand-sized cases and odd inputs: boundaries, fallbacks, ordering and empty frames."""

import json
import os
import tempfile

import pytest

from critiq.operators import graph as gr
from critiq.operators import recommend as rc
from critiq.operators import reviews as rv
from critiq.sources import readers
from critiq.sources.schemas import REVIEW_SCHEMA

RATINGS = [("u1", "a", 5.0), ("u1", "b", 3.0), ("u1", "c", 1.0),
           ("u2", "a", 4.0), ("u2", "b", 2.0), ("u2", "d", 5.0),
           ("u3", "a", 1.0), ("u3", "c", 5.0), ("u3", "d", 2.0),
           ("u4", "b", 4.0), ("u4", "c", 2.0), ("u4", "d", 4.0)]
TESTS = [("u1", "d"), ("new", "d"), ("u4", "new"), ("new", "new")]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(RATINGS, "user_id string, business_id string, stars double")


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(TESTS, "user_id string, business_id string")


def test_user_weights(train, pairs):
    got = {(r.user_id, r.other_user_id): r.weight
           for r in rc.user_pair_weights(train, pairs).collect()}
    assert got[("u1", "u2")] == pytest.approx(0.196116, abs=1e-6)
    assert got[("u1", "u3")] == pytest.approx(-0.986394, abs=1e-6)
    assert got[("u1", "u4")] == pytest.approx(0.894427, abs=1e-6)


def test_item_weights(train, pairs):
    got = {(r.business_id, r.other_business_id): r.weight
           for r in rc.business_pair_weights(train, pairs).collect()}
    assert got[("d", "a")] == pytest.approx(0.922441, abs=1e-6)
    assert got[("d", "b")] == pytest.approx(-0.514496, abs=1e-6)
    assert got[("d", "c")] == pytest.approx(-0.996729, abs=1e-6)


def test_user_and_item_predictions_with_fallbacks(train, pairs):
    user = {(r.user_id, r.business_id): r.prediction
            for r in rc.predict_user_cf(train, pairs).collect()}
    item = {(r.user_id, r.business_id): r.prediction
            for r in rc.predict_item_cf(train, pairs).collect()}
    assert user == pytest.approx({("u1", "d"): 4.094426, ("new", "d"): 3.0,
                                  ("u4", "new"): 3.333333, ("new", "new"): 3.0}, abs=1e-6)
    assert item == pytest.approx({("u1", "d"): 5.0, ("new", "d"): 3.666667,
                                  ("u4", "new"): 3.0, ("new", "new"): 3.0}, abs=1e-6)


def test_duplicate_ratings_keep_the_highest_and_headers_go(spark):
    raw = spark.createDataFrame([("user_id", "business_id", None), ("u", "b", 2.0),
                                 ("u", "b", 4.0), ("v", "b", None)],
                                "user_id string, business_id string, stars double")
    assert [tuple(r) for r in readers.clean_ratings(raw).collect()] == [("u", "b", 4.0)]


def test_repeated_csv_headers_anywhere(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="critiq-edge-"), "rows.csv")
    with open(path, "w") as fh:
        fh.write("user_id,business_id\nu1,b1\nuser_id,business_id\nu1,b1\nu2,b2\nu3\n")
    rows = readers.clean_interactions(readers.read_interactions(spark, path)).collect()
    assert sorted(tuple(r) for r in rows) == [("u1", "b1"), ("u2", "b2")]


def test_json_missing_key_is_null_and_malformed_fails(spark):
    folder = tempfile.mkdtemp(prefix="critiq-json-")
    good = os.path.join(folder, "good.json")
    with open(good, "w") as fh:
        fh.write(json.dumps({"review_id": "r1", "user_id": "u", "stars": 5.0}) + "\n")
    row = readers.read_reviews(spark, good).first()
    assert row.business_id is None and row.stars == 5.0
    bad = os.path.join(folder, "bad.json")
    with open(bad, "w") as fh:
        fh.write('{"review_id": "r1", "stars": \n')
    with pytest.raises(Exception):
        readers.read_reviews(spark, bad).collect()


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_emoji_counts_one_and_ids_sort_by_bytes(spark):
    import datetime as dt
    t = dt.datetime(2018, 1, 1)
    rows = [("r1", "10", "b", 5.0, 1, 0, 0, "a\U0001F600", t, t),
            ("r2", "9", "b", 4.0, 0, 0, 0, None, t, t),
            ("r3", "Ab", "b", 3.0, None, 0, 0, "", t, t),
            ("r4", "aB", "b", None, 2, 0, 0, "xyz", t, t)]
    cur = rv.current_reviews(_reviews(spark, rows))
    assert rv.longest_text_length(rv.with_text_length(cur)).first()[0] == 3
    top = [r.user_id for r in rv.top_by_count(cur, "user_id", 20).orderBy("rank").collect()]
    assert top == ["10", "9", "Ab", "aB"]
    assert rv.top_by_count(cur, "user_id", 20).count() == 4


def test_newer_version_replaces_and_redelivery_is_ignored(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    rows = [("r1", "u", "b", 2.0, 0, 0, 0, "x", t0, t0),
            ("r1", "u", "b", 5.0, 3, 0, 0, "x more", t0, t1),
            ("r1", "u", "b", 2.0, 0, 0, 0, "x", t0, t0)]
    cur = rv.current_reviews(_reviews(spark, rows)).collect()
    assert len(cur) == 1 and cur[0].stars == 5.0
    revisions = rv.review_star_revisions(_reviews(spark, rows)).collect()
    assert [(r.versions, r.first_stars, r.latest_stars) for r in revisions] == [(2, 2.0, 5.0)]


def test_validation_reasons(spark):
    import datetime as dt
    t = dt.datetime(2018, 1, 1)
    rows = [("r1", None, "b", 5.0, 0, 0, 0, "x", t, t),
            ("r2", "u", "b", 6.0, 0, 0, 0, "x", t, t),
            ("r3", "u", "b", 4.0, -1, 0, 0, "x", t, t),
            ("r4", "u", "b", 4.0, None, None, None, None, t, t),
            ("r4", "u", "b", 4.0, None, None, None, None, t, t)]
    valid, quarantine = rv.validate_reviews(_reviews(spark, rows))
    assert [r.review_id for r in valid.collect()] == ["r4"]
    assert sorted((r.review_id, r.reason) for r in quarantine.collect()) == [
        ("r1", "missing_field"), ("r2", "bad_stars"), ("r3", "negative_votes")]


def test_fewer_states_than_k_and_empty_input(spark):
    empty = _reviews(spark, [])
    directory = spark.createDataFrame([("b", "NV")], "business_id string, state string")
    assert rv.top_states(rv.current_reviews(empty), directory, 5).count() == 0
    assert rv.useful_review_count(rv.current_reviews(empty)).first()[0] == 0
    assert rv.longest_text_length(rv.with_text_length(rv.current_reviews(empty))).first()[0] == 0


def test_graph_of_one_edge(spark):
    edges = spark.createDataFrame([("x", "y")], "src string, dst string")
    coded, index = gr.index_graph(edges)
    scores = gr.edge_betweenness(coded).collect()
    assert [r.betweenness for r in scores] == [1.0]
    assert gr.remove_top_edge(coded, gr.edge_betweenness(coded)).count() == 0
    assert {(r.v, r.component, r.size) for r in gr.connected_components(coded).collect()} == {(0, 0, 2), (1, 0, 2)}
