"""End-to-end jobs and table-level queries.

* ``critiq.plans.jobs``    -- the batch jobs with input and output paths (also a CLI).
* ``critiq.plans.catalog`` -- every query as a function of (spark, tables_dir) that
  reads the Parquet tables of one folder and returns a DataFrame.
"""
