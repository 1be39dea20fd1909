"""End-to-end jobs: CSV inputs with repeated header lines, written reports read back."""

import csv
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from critiq.plans import catalog, jobs
from tests.conftest import data_dir, read_report


def _csv(rows, header):
    """Write a made-up CSV export: two concatenated files, each with its header line."""
    folder = tempfile.mkdtemp(prefix="critiq-csv-")
    path = os.path.join(folder, "export.csv")
    half = len(rows) // 2
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh)
        for chunk in (rows[:half], rows[half:]):
            writer.writerow(header)
            writer.writerows(chunk)
    return path


def _read_csv_dir(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_itemset_report_format(spark, tmp_root):
    rows = [("u1", "a"), ("u1", "b"), ("u1", "c"), ("u2", "a"), ("u2", "b"), ("u3", "a"),
            ("u3", "c"), ("u4", "b"), ("u4", "c"), ("u5", "a"), ("u5", "b"), ("u5", "c")]
    src = _csv(rows, ["user_id", "business_id"])
    out = os.path.join(tmp_root, "itemsets")
    frequent = jobs.itemsets_job(spark, 1, 3, src, out)
    assert frequent.count() == 6
    text = read_report(spark, out)
    assert text == ("Candidates:\n('a'),('b'),('c')\n\n('a', 'b'),('a', 'c'),('b', 'c')\n\n"
                    "Frequent Itemsets:\n('a'),('b'),('c')\n\n('a', 'b'),('a', 'c'),('b', 'c')")


def test_summary_job_writes_one_json_object(spark, tmp_root):
    out = os.path.join(tmp_root, "summary")
    src = os.path.join(data_dir("sf0.001"), "reviews.parquet")
    summary = jobs.review_summary_job(spark, src, out).first()
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    obj = json.loads(text)
    assert obj["useful_count"] == summary["useful_count"]
    assert obj["top_20_users"][0] == [summary["top_20_users"][0]["id"],
                                      summary["top_20_users"][0]["count"]]
    assert set(obj) == {"useful_count", "5_stars_rating", "longest_characters", "distinct_users",
                        "top_20_users", "distinct_business", "top20_business"}


def test_state_stars_csv(spark, tmp_root):
    out = os.path.join(tmp_root, "states")
    d = data_dir("sf0.001")
    ranked = jobs.state_stars_job(spark, os.path.join(d, "reviews.parquet"),
                                  os.path.join(d, "businesses.parquet"), out)
    lines = _read_csv_dir(out)
    assert lines[0] == "state,stars"
    assert len(lines) == ranked.count() + 1


def test_prediction_job_from_csv_with_headers(spark, tmp_root):
    train = _csv([("u1", "a", 5), ("u1", "b", 3), ("u2", "a", 4), ("u2", "b", 2),
                  ("u3", "a", 1), ("u3", "c", 5)], ["user_id", "business_id", "stars"])
    test = _csv([("u1", "c", ""), ("new", "a", "")], ["user_id", "business_id", "stars"])
    for method in ("2", "3", "1"):
        out = os.path.join(tmp_root, f"pred{method}")
        jobs.prediction_job(spark, train, test, method, out)
        lines = _read_csv_dir(out)
        assert lines[0] == "user_id,business_id,prediction"
        assert len(lines) == 3


def test_community_job_reports(spark, tmp_root):
    edges = [("A", "B"), ("A", "C"), ("B", "C"), ("B", "D"), ("D", "E"), ("D", "F"), ("D", "G"),
             ("E", "F"), ("F", "G")]
    # made-up visits: each edge becomes two shared businesses of its two users
    rows = []
    for i, (u, v) in enumerate(edges):
        for j in range(2):
            rows += [(u, f"b{i}_{j}"), (v, f"b{i}_{j}")]
    src = _csv(rows, ["user_id", "business_id"])
    b_out, c_out = os.path.join(tmp_root, "btw"), os.path.join(tmp_root, "com")
    jobs.community_job(spark, 2, src, b_out, c_out)
    betweenness = read_report(spark, b_out).split("\n")
    assert betweenness[0] == "('B', 'D'), 12.0"
    assert read_report(spark, c_out) == "'A', 'B', 'C', 'D', 'E', 'F', 'G'"


def test_upsert_is_order_independent_and_idempotent(spark, tmp_root):
    feed = catalog._reviews(spark, data_dir("sf0.001"))
    table = os.path.join(tmp_root, "upsert")
    late, early = feed.where(F.col("ingested_at") >= "2017-06-01"), feed.where(
        F.col("ingested_at") < "2017-06-01")
    jobs.upsert_reviews(spark, table, late)
    jobs.upsert_reviews(spark, table, early)
    first = sorted(map(tuple, jobs.upsert_reviews(spark, table, feed).collect()))
    again = sorted(map(tuple, jobs.upsert_reviews(spark, table, feed).collect()))
    expected = sorted(map(tuple, catalog.current_reviews_upsert(spark, data_dir("sf0.001"))
                          .collect()))
    assert first == again == expected


def test_json_lines_inputs(spark, tmp_root):
    folder = tempfile.mkdtemp(prefix="critiq-jsonl-")
    reviews = os.path.join(folder, "reviews.json")
    businesses = os.path.join(folder, "businesses.json")
    # made-up records; the second review lacks its business key, one id holds a quote
    records = [
        {"review_id": "r1", "user_id": 'u"1', "business_id": "b1", "stars": 5.0, "useful": 2,
         "text": "great", "date": "2018-01-01T10:00:00Z", "ingested_at": "2018-01-01T11:00:00Z"},
        {"review_id": "r2", "user_id": "u2", "stars": 3.0, "useful": 0, "text": "ok",
         "date": "2018-01-02T10:00:00Z", "ingested_at": "2018-01-02T11:00:00Z"},
        {"review_id": "r3", "user_id": "u2", "business_id": "b2", "stars": 2.0, "useful": 1,
         "text": "meh", "date": "2018-01-03T10:00:00Z", "ingested_at": "2018-01-03T11:00:00Z"},
    ]
    with open(reviews, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")
    with open(businesses, "w") as fh:
        fh.write(json.dumps({"business_id": "b1", "state": "NV"}) + "\n")
        fh.write(json.dumps({"business_id": "b2", "state": "AZ"}) + "\n")
    ranked = jobs.state_stars_job(spark, reviews, businesses, os.path.join(tmp_root, "jstates"))
    assert [(r.state, r.stars, r.rank) for r in ranked.orderBy("rank").collect()] == [
        ("NV", 5.0, 1), ("AZ", 2.0, 2)]
    out = os.path.join(tmp_root, "jsummary")
    jobs.review_summary_job(spark, reviews, out)
    obj = json.loads("".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*")))))
    assert obj["useful_count"] == 2 and obj["distinct_business"] == 2
    assert ['u"1', 1] in obj["top_20_users"]


def test_validation_job_writes_both_tables_and_never_replaces(spark, tmp_root):
    import pytest
    src = os.path.join(data_dir("odd"), "reviews.parquet")
    valid_out = os.path.join(tmp_root, "valid")
    quarantine_out = os.path.join(tmp_root, "quarantine")
    valid = jobs.validate_reviews_job(spark, src, valid_out, quarantine_out)
    reasons = {r.reason for r in spark.read.parquet(quarantine_out).select("reason").distinct().collect()}
    assert valid.count() > 0
    assert reasons <= {"missing_field", "bad_stars", "negative_votes"} and reasons
    with pytest.raises(Exception):
        jobs.validate_reviews_job(spark, src, valid_out, os.path.join(tmp_root, "q2"))
