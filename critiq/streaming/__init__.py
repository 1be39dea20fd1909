"""Structured Streaming jobs over the review feed.

* ``critiq.streaming.feed``  -- the feed as a stream and the per-review state
  operator that turns versions into signed changes.
* ``critiq.streaming.tables`` -- idempotent result tables written per micro-batch.
* ``critiq.streaming.jobs``  -- the streaming jobs themselves.
"""
