"""Distributed numbering helpers against plain Python."""

from pyspark.sql import functions as F

from critiq.functions.ranking import dense_index, ordered_running_sum, position_in_group


def test_position_in_group_both_paths(spark):
    rows = [("g1", k) for k in (5, 1, 9, 3, 7, 2)] + [("g2", k) for k in (4, 8)]
    df = spark.createDataFrame(rows, "g string, k long")
    truth = {}
    for g in ("g1", "g2"):
        keys = sorted(k for gg, k in rows if gg == g)
        truth.update({(g, k): i for i, k in enumerate(keys)})
    plain = {(r.g, r.k): r.position for r in position_in_group(df, "g", "k").collect()}
    bucketed = {(r.g, r.k): r.position
                for r in position_in_group(df, "g", "k", bucket_size=2).collect()}
    assert plain == truth == bucketed


def test_dense_index_follows_byte_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("10",), ("9",), (None,)],
                               "id string")
    got = {r["id"]: r["index"] for r in dense_index(df, "id", "index", num_partitions=3).collect()}
    assert got == {"10": 0, "9": 1, "B": 2, "a": 3, "b": 4}


def test_ordered_running_sum(spark):
    df = spark.range(1, 101).withColumn("v", F.col("id") * 2)
    rows = ordered_running_sum(df, ["id"], "v", "running", "step", num_partitions=7).collect()
    assert sorted((r.step, r.running) for r in rows) == [(i, i * (i + 1)) for i in range(1, 101)]
