"""Streaming jobs: final results against reference SQL, and stop / restart safety."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from critiq.plans import catalog, catalog_sql
from critiq.sources import readers
from critiq.sources.schemas import REVIEW_SCHEMA
from critiq.streaming import jobs as sj
from tests.conftest import data_dir, duck, duck_rows, spark_rows

STREAM_QUERIES = [
    "review_feed_stream_ingest", "stream_business_running_stars", "stream_state_stars_live",
    "stream_daily_top_businesses", "stream_late_review_audit", "stream_first_review_per_user",
    "stream_hourly_review_counts",
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_final_result_matches_reference_sql(spark, con, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.01"))
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert spark_rows(df) == duck_rows(con, sql)


@pytest.fixture(scope="module")
def split_feed(spark):
    """The sf0.001 feed cut into arrival-ordered files, returned as two folders' worth."""
    feed = readers.read_reviews(spark, readers.table_path(data_dir("sf0.001"), "reviews"))
    root = tempfile.mkdtemp(prefix="critiq-feed-")
    ordered = feed.withColumn("_part", F.ntile(6).over(Window.orderBy("ingested_at", "review_id")))
    for part in range(1, 7):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(root, "staging", f"p{part}"))
    files = [glob.glob(os.path.join(root, "staging", f"p{part}", "*.parquet"))[0]
             for part in range(1, 7)]
    return root, files


def _deliver(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        target = os.path.join(folder, f"batch-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(path, target)


@pytest.mark.parametrize("job", ["ingest", "business", "daily", "first", "hourly", "state", "late"])
def test_restart_gives_the_uninterrupted_result(spark, split_feed, job):
    root, files = split_feed
    run_id = tempfile.mkdtemp(prefix=f"critiq-{job}-", dir=root)

    def run(folder, out):
        if job == "ingest":
            return sj.ingest_reviews(spark, folder, out, max_files=1)
        if job == "business":
            return sj.business_running_stars(spark, folder, out, max_files=1)
        if job == "daily":
            return sj.daily_top_businesses(spark, folder, out, max_files=1)
        if job == "first":
            return sj.first_review_per_user(spark, folder, out, max_files=1)
        if job == "state":
            directory = readers.read_businesses(
                spark, readers.table_path(data_dir("sf0.001"), "businesses"))
            return sj.state_stars_live(spark, folder, directory, out, max_files=1)
        if job == "late":
            audit, _ = sj.late_review_audit(spark, folder, out, max_files=1)
            return audit
        return sj.hourly_review_counts(spark, folder, out, max_files=1)

    once = os.path.join(run_id, "once")
    _deliver(files, os.path.join(once, "in"), 6)
    expected = spark_rows(run(os.path.join(once, "in"), os.path.join(once, "out")))

    twice = os.path.join(run_id, "twice")
    _deliver(files, os.path.join(twice, "in"), 3)
    run(os.path.join(twice, "in"), os.path.join(twice, "out"))
    _deliver(files, os.path.join(twice, "in"), 6)
    again = spark_rows(run(os.path.join(twice, "in"), os.path.join(twice, "out")))
    assert again == expected


def test_watermarked_counts_never_exceed_distinct_reviews(spark, con):
    rows = catalog.stream_watermarked_hourly_counts(spark, data_dir("sf0.01")).collect()
    truth = dict(con.execute(
        "SELECT CAST(floor(epoch_us(date) / 3600000000) AS BIGINT), count(DISTINCT review_id) "
        "FROM reviews GROUP BY 1").fetchall())
    assert rows
    assert all(r.review_count >= 1 for r in rows)
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)
    assert sum(r.review_count for r in rows) <= sum(truth.values())


def test_watermark_drops_a_record_that_comes_after_its_hour_closed(spark):
    folder = tempfile.mkdtemp(prefix="critiq-watermark-")
    feed = os.path.join(folder, "in")
    out = os.path.join(folder, "out")
    # reviews made up for the test: (id, day, hour), one delivery a list
    deliveries = [[("a", 1, 5), ("b", 1, 5)], [("c", 3, 0)], [("late", 1, 5), ("d", 3, 0)]]
    for rows in deliveries:
        made = spark.createDataFrame(rows, "review_id string, day int, hour int").select(
            "review_id", F.make_timestamp(F.lit(2020), F.lit(1), "day", "hour", F.lit(30), F.lit(0)).alias("date"))
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA
                  if f.name not in made.columns]
        made.select("*", *others).coalesce(1).write.mode("append").parquet(feed)
        result = sj.watermarked_hourly_counts(spark, feed, out, max_files=1)
    assert sorted(r.review_count for r in result.collect()) == [2, 2]


def test_late_side_table_holds_each_late_review_once(spark, split_feed):
    root, files = split_feed
    run_id = tempfile.mkdtemp(prefix="critiq-late-", dir=root)
    _deliver(files, os.path.join(run_id, "in"), 6)
    audit, late = sj.late_review_audit(spark, os.path.join(run_id, "in"),
                                       os.path.join(run_id, "out"), max_files=2)
    late_rows = late.collect()
    assert len({r.review_id for r in late_rows}) == len(late_rows)
    assert len(late_rows) == sum(r.late for r in audit.collect())
    assert all(r.delay_hours > 24 for r in late_rows)


@pytest.mark.parametrize("job", ["ingest", "business"])
def test_reverse_arrival_order_gives_the_same_result(spark, split_feed, job):
    root, files = split_feed
    run_id = tempfile.mkdtemp(prefix=f"critiq-rev-{job}-", dir=root)
    run = sj.ingest_reviews if job == "ingest" else sj.business_running_stars
    forward, backward = os.path.join(run_id, "fwd"), os.path.join(run_id, "bwd")
    _deliver(files, os.path.join(forward, "in"), 6)
    expected = spark_rows(run(spark, os.path.join(forward, "in"), os.path.join(forward, "out"),
                              max_files=1))
    reversed_files = list(reversed(files))
    for upto in (2, 4, 6):
        _deliver(reversed_files, os.path.join(backward, "in"), upto)
        got = run(spark, os.path.join(backward, "in"), os.path.join(backward, "out"), max_files=1)
    assert spark_rows(got) == expected


def test_kept_versions_are_compared_by_joins(spark, tmp_root):
    from critiq.streaming.feed import KEPT_SCHEMA, version_changes
    from critiq.streaming.tables import BatchTable

    log = BatchTable(spark, f"{tmp_root}/kept-versions", KEPT_SCHEMA, keep=None)
    schema = "review_id string, user_id string, business_id string, stars double, date_us long, ingested_us long"

    def changes(batch_id, *rows):
        batch = spark.createDataFrame([(r, "u", "b", stars, 0, at) for r, stars, at in rows], schema)
        return sorted((r.sign, r.review_id, r.stars) for r in version_changes(batch, log, batch_id).collect())

    assert changes(0, ("r", 1.0, 5), ("r", 2.0, 6), ("s", 3.0, 5)) == [(1, "r", 2.0), (1, "s", 3.0)]
    second = [("r", 4.0, 7), ("s", 3.0, 5), ("t", 5.0, 1)]
    for _ in range(2):  # a batch that runs again finds the same changes
        assert changes(1, *second) == [(-1, "r", 2.0), (1, "r", 4.0), (1, "t", 5.0)]
