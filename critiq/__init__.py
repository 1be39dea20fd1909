"""critiq: distributed analytics for user-business activity on Apache Spark.

The library works on review feeds, interaction exports and rating files. Every
operator is a function from Spark DataFrames to Spark DataFrames, so it runs
wherever the session runs: a laptop in ``local[*]`` mode or a large cluster.

Sub-packages:

* ``critiq.sources``   -- declared schemas, readers, cleaning of raw exports and sinks.
* ``critiq.functions`` -- column expressions and distributed numbering / ranking helpers.
* ``critiq.operators`` -- the analytic operators: review statistics, frequent
  itemsets, set similarity, rating prediction, graph communities, sketches.
* ``critiq.plans``     -- end-to-end jobs (read, compute, write) and the table-level
  queries that run them over a folder of Parquet tables.
* ``critiq.streaming`` -- Structured Streaming versions of the review-feed jobs.
"""

__version__ = "0.1.0"
