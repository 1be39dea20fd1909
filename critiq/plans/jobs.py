"""Batch jobs: read inputs, compute, write results.  Also runnable as a CLI.

    python -m critiq.plans.jobs [--checkpoint-dir SHARED_DIR] COMMAND ARGS...

    python -m critiq.plans.jobs summary REVIEWS OUT
    python -m critiq.plans.jobs state-stars REVIEWS BUSINESSES OUT_CSV
    python -m critiq.plans.jobs validate REVIEWS VALID_OUT QUARANTINE_OUT
    python -m critiq.plans.jobs upsert REVIEWS TABLE
    python -m critiq.plans.jobs history REVIEWS TABLE
    python -m critiq.plans.jobs itemsets CASE SUPPORT INTERACTIONS OUT [N_CHUNKS]
    python -m critiq.plans.jobs active-itemsets THRESHOLD SUPPORT INTERACTIONS OUT
    python -m critiq.plans.jobs similar INTERACTIONS OUT_CSV
    python -m critiq.plans.jobs predict TRAIN TEST METHOD OUT_CSV
    python -m critiq.plans.jobs communities THRESHOLD INTERACTIONS OUT_BETWEENNESS OUT_COMMUNITIES

Inputs may be Parquet, JSON lines or CSV (chosen by extension); repeated CSV
header lines are dropped.  ``METHOD`` is ``1``/``als``, ``2``/``user_cf`` or
anything else for item-based filtering.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.operators import graph as gr
from critiq.operators import history
from critiq.operators import itemsets as its
from critiq.operators import recommend as rc
from critiq.operators import reviews as rv
from critiq.operators import similarity as sim
from critiq.session import cut_lineage
from critiq.sources import readers, sinks
from critiq.sources.schemas import HISTORY_SCHEMA, REVIEW_SCHEMA

_VERSION_PREFIX = "_v="


# ---------------------------------------------------------------- storage helpers

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed version folders of a table: version number -> one folder path."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith(_VERSION_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            number = int(name[len(_VERSION_PREFIX):].split("-")[0])
            found.setdefault(number, status.getPath().toString())
    return found


def _new_version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_VERSION_PREFIX}{version:08d}-{uuid.uuid4().hex}"


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete version of a review table (empty when none exists)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.schema(REVIEW_SCHEMA).parquet(versions[max(versions)])


def upsert_reviews(spark: SparkSession, table: str, updates: DataFrame | None) -> DataFrame:
    """Merge ``updates`` into the review table at ``table``; return the new table.

    Each merge writes a new, uniquely named version folder and readers take the
    newest one with a success marker, so a failed merge leaves the previous
    version in place, a re-run is safe and nothing is ever deleted.  Older or
    repeated rows never replace newer ones.
    """
    if updates is None:
        return read_review_table(spark, table)
    versions = _versions(spark, table)
    merged = rv.merge_latest(read_review_table(spark, table),
                             updates.select(*REVIEW_SCHEMA.fieldNames()))
    target = _new_version_path(table, (max(versions) + 1) if versions else 0)
    merged.write.parquet(target)
    return spark.read.schema(REVIEW_SCHEMA).parquet(target)


def read_review_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions of all reviews in the history at ``table``, with their periods."""
    parts = _versions(spark, table)
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return history.latest_parts(
        spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField("part", T.IntegerType())]))
        .parquet(*parts.values()))


def merge_review_history(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Merge feed records into the history at ``table``; return the new history.

    Only reviews with new versions are written, as one more part of the table.  Parts are
    never changed, so a failed merge leaves the history as it was and may be repeated.
    """
    parts = _versions(spark, table)
    number = max(parts) + 1 if parts else 0
    (history.changed_history(read_review_history(spark, table), records)
     .withColumn("part", F.lit(number)).write.parquet(_new_version_path(table, number)))
    return read_review_history(spark, table)


# ---------------------------------------------------------------- review jobs

def review_summary_job(spark: SparkSession, reviews_path: str, out_path: str,
                       k: int = 20) -> DataFrame:
    """Counts, longest text and top users / businesses of the feed, as one JSON object."""
    current = rv.current_reviews(rv.with_text_length(readers.read_reviews(spark, reviews_path)),
                                 ["user_id", "business_id", "stars", "useful", "text_length"])
    summary = rv.review_summary(cut_lineage(current), k)
    sinks.write_summary_json(summary, out_path)
    return summary


def state_stars_job(spark: SparkSession, reviews_path: str, businesses_path: str,
                    out_path: str) -> DataFrame:
    """Mean stars per state, written as CSV ``state,stars`` in rank order."""
    current = rv.current_reviews(readers.read_reviews(spark, reviews_path),
                                 ["business_id", "stars"])
    ranked = rv.state_average_stars(current, readers.read_businesses(spark, businesses_path))
    ordered = ranked.orderBy("rank").select("state", "stars")
    sinks.write_result_csv(ordered, out_path)
    return ranked


def validate_reviews_job(spark: SparkSession, reviews_path: str, valid_out: str,
                         quarantine_out: str) -> DataFrame:
    """Typed load with validation: valid rows to one table, invalid ones with a reason."""
    valid, quarantine = rv.validate_reviews(readers.read_reviews(spark, reviews_path))
    quarantine.write.parquet(quarantine_out)
    valid.write.parquet(valid_out)
    return spark.read.schema(REVIEW_SCHEMA).parquet(valid_out)


# ---------------------------------------------------------------- interaction and rating jobs

def _interactions(spark: SparkSession, path: str) -> DataFrame:
    return readers.read_interactions(spark, path)


def itemsets_job(spark: SparkSession, case: int, support: int, input_path: str,
                 out_path: str, n_chunks: int = 1) -> DataFrame:
    """Two-pass frequent itemsets; case 1 mines user baskets, any other case business baskets.

    Writes the itemset report (candidates, then frequent itemsets, one line per
    size) and returns the frequent itemsets with their supports.
    """
    clean = readers.clean_interactions(_interactions(spark, input_path))
    key, item = ("user_id", "business_id") if int(case) == 1 else ("business_id", "user_id")
    pairs = its.basket_items(clean, key, item)
    counted, frequent = its.son_frequent_itemsets(pairs, int(support), int(n_chunks))
    sinks.write_itemset_report(counted, frequent, out_path)
    return frequent


def active_itemsets_job(spark: SparkSession, threshold: int, support: int, input_path: str,
                        out_path: str, n_chunks: int = 1) -> DataFrame:
    """Frequent itemsets over baskets of users with more than ``threshold`` rows."""
    rows = (readers.drop_header_rows(_interactions(spark, input_path))
            .where(F.col("business_id").isNotNull()))
    qualified = its.qualified_keys(rows, int(threshold)).select("user_id")
    pairs = its.basket_items(rows.join(qualified, "user_id", "left_semi"), "user_id", "business_id")
    counted, frequent = its.son_frequent_itemsets(pairs, int(support), int(n_chunks))
    sinks.write_itemset_report(counted, frequent, out_path)
    return frequent


def similar_businesses_job(spark: SparkSession, input_path: str, out_path: str,
                           threshold: float = 0.5, bands: int = 51, rows: int = 2) -> DataFrame:
    """Business pairs with visitor Jaccard >= threshold via LSH; CSV ordered by both ids."""
    members = sim.set_members(readers.clean_interactions(_interactions(spark, input_path)),
                              "business_id", "user_id")
    found = (sim.similar_pairs(members, threshold, bands, rows)
             .select(F.col("set_1").alias("business_id_1"), F.col("set_2").alias("business_id_2"),
                     "similarity"))
    sinks.write_result_csv(found, out_path, ["business_id_1", "business_id_2"])
    return found


def prediction_job(spark: SparkSession, train_path: str, test_path: str, method: str,
                   out_path: str) -> DataFrame:
    """Predict stars for the test pairs: ``1``/``als``, ``2``/``user_cf``, else item-based."""
    raw_train = readers.read_ratings(spark, train_path)
    raw_test = readers.read_ratings(spark, test_path)
    train = readers.clean_ratings(raw_train)
    pairs = rc.distinct_test_pairs(raw_test)
    method = str(method)
    if method in ("1", "als"):
        users, businesses = rc.id_indexes(raw_train, raw_test)
        predictions = rc.predict_als(train, pairs, users, businesses)
    elif method in ("2", "user_cf"):
        predictions = rc.predict_user_cf(train, pairs)
    else:
        predictions = rc.predict_item_cf(train, pairs)
    predictions = cut_lineage(predictions)
    sinks.write_result_csv(predictions, out_path, ["user_id", "business_id"])
    return predictions


def community_job(spark: SparkSession, threshold: int, input_path: str, betweenness_out: str,
                  components_out: str) -> DataFrame:
    """Betweenness report of the co-visit graph and the members of its connected components."""
    clean = readers.clean_interactions(_interactions(spark, input_path))
    coded, index = gr.index_graph(gr.cooccurrence_edges(clean, int(threshold)))
    scores = gr.decode(gr.rank_edges(cut_lineage(gr.edge_betweenness(coded))), index,
                       {"a": "user_id_1", "b": "user_id_2"})
    sinks.write_betweenness_report(scores, betweenness_out)
    named = gr.decode(gr.decode(gr.connected_components(coded), index, {"v": "user_id"})
                      .withColumnRenamed("component", "_c"), index, {"_c": "community"})
    sinks.write_community_report(named.select("user_id", "community", "size"), components_out)
    return named


def _main(argv: list[str]) -> None:
    from critiq.session import build_session
    extra = {}
    if argv and argv[0] == "--checkpoint-dir":
        extra["spark.checkpoint.dir"] = argv[1]
        argv = argv[2:]
    spark = build_session(extra=extra)
    command, args = argv[0], argv[1:]
    commands = {
        "summary": review_summary_job, "state-stars": state_stars_job,
        "validate": validate_reviews_job, "itemsets": itemsets_job,
        "active-itemsets": active_itemsets_job, "similar": similar_businesses_job,
        "predict": prediction_job, "communities": community_job,
    }
    if command == "upsert":
        upsert_reviews(spark, args[1], readers.read_reviews(spark, args[0]))
    elif command == "history":
        merge_review_history(spark, args[1], readers.read_reviews(spark, args[0]))
    else:
        commands[command](spark, *args)
    spark.stop()


if __name__ == "__main__":
    _main(sys.argv[1:])
