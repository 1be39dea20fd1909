"""Pairs formed in the cells of a grid."""

import numpy as np

from critiq.functions import blocks
from critiq.operators import recommend


def test_a_popular_key_is_paired_a_slice_at_a_time(monkeypatch):
    monkeypatch.setattr(blocks, "STEPS", 100)
    owner, right = np.repeat(np.arange(50), 2), np.repeat([3, 7], [40, 2])
    keys = np.tile([3, 5], 50)
    parts = list(blocks.slices(owner, keys, right))
    assert [p.start for p in parts[1:]] == [p.stop for p in parts[:-1]] and parts[-1].stop == 100
    sizes = [len(blocks.matches(keys[p], right)[0]) for p in parts]
    assert sum(sizes) == 50 * 40 and max(sizes) <= 140


def test_weights_of_a_popular_business_are_not_shuffled(spark):
    raters = spark.range(300).selectExpr("concat('u', id) user_id", "'hot' business_id", "double(id % 5 + 1) stars")
    others = spark.range(300).selectExpr("concat('u', id) user_id", "concat('b', id % 20) business_id",
                                         "double(id % 4 + 1) stars")
    train = raters.unionByName(others)
    found = recommend.user_pair_weights(train, raters.select("user_id", "business_id"))
    assert found.count() == 300 * 300
    plan = found._jdf.queryExecution().executedPlan().toString()
    # the pairs come out of the last step; nothing joins or groups them afterwards
    assert plan.index("FlatMapGroupsInArrow") < min(plan.find(step) for step in ("Join", "Exchange") if step in plan)
