"""Distributed sinks for job results.

Every writer is a Spark write: results are never collected to the driver, and
a writer never replaces what already exists at its output path.
Text reports are globally sorted before writing, so several tasks write
consecutive part files and the report is the parts read in name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_quote(c: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def _pairs_json(top: Column) -> Column:
    """``[[id, count], ...]`` from an array of struct(id, count)."""
    items = F.transform(top, lambda s: F.concat(F.lit("["), _json_quote(s["id"]), F.lit(","),
                                                s["count"].cast("string"), F.lit("]")))
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write the one-row review summary as one JSON object; top lists as [id, count] pairs."""
    line = F.concat(
        F.lit('{"useful_count":'), F.col("useful_count").cast("string"),
        F.lit(',"5_stars_rating":'), F.col("5_stars_rating").cast("string"),
        F.lit(',"longest_characters":'), F.col("longest_characters").cast("string"),
        F.lit(',"distinct_users":'), F.col("distinct_users").cast("string"),
        F.lit(',"top_20_users":'), _pairs_json(F.col("top_20_users")),
        F.lit(',"distinct_business":'), F.col("distinct_business").cast("string"),
        F.lit(',"top20_business":'), _pairs_json(F.col("top_20_businesses")),
        F.lit("}"))
    summary.select(line.alias("value")).coalesce(1).write.text(path)


def write_result_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header line, globally ordered when ``order_by`` is given."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.option("header", True).csv(path)


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write (key..., value) rows as text lines in key order."""
    keys = [c for c in lines.columns if c != "value"]
    lines.orderBy(*keys).select("value").write.text(path)


def _tuple_text(items: Column) -> Column:
    """Python-tuple spelling: ('a') for one item, ('a', 'b') for more."""
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))


def _size_lines(itemsets: DataFrame, section: int) -> DataFrame:
    """One line per itemset size: the size's itemsets in order, comma-separated.

    Each line gathers exactly what it prints, so a line's length is bounded
    by the report itself.
    """
    ordered = F.array_sort(F.collect_list(F.struct("items", _tuple_text(F.col("items"))
                                                   .alias("t"))))
    return (itemsets.groupBy(F.size("items").alias("size"))
            .agg(F.array_join(F.transform(ordered, lambda s: s["t"]), ",").alias("value"))
            .select(F.lit(section).alias("_section"), "size", F.lit(0).alias("_blank"), "value"))


def write_itemset_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write ``Candidates:`` then ``Frequent Itemsets:``, one line per itemset size.

    Itemsets are sorted within their size; a blank line separates sizes and the
    two sections.
    """
    spark = candidates.sparkSession
    blank_row = "_section int, size int, _blank int, value string"
    heads = spark.createDataFrame([(0, 0, 0, "Candidates:"), (2, 0, 0, "Frequent Itemsets:")],
                                  blank_row)
    lines = None
    for section, sets in ((1, candidates), (3, frequent)):
        per_size = _size_lines(sets, section)
        # a blank line before every size line except the first of its section
        blanks = (per_size.select("_section", "size")
                  .join(per_size.agg(F.min("size").alias("_first")),
                        F.col("size") > F.col("_first"))
                  .select("_section", "size", F.lit(-1).alias("_blank"), F.lit("").alias("value")))
        body = per_size.unionByName(blanks)
        lines = body if lines is None else lines.unionByName(body)
    section_gap = spark.createDataFrame([(1, 1 << 30, 0, "")], blank_row)
    _write_lines(heads.unionByName(lines).unionByName(section_gap), path)


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """Lines ``('u1', 'u2'), score`` in rank order (betweenness descending, then edge)."""
    line = F.concat(F.lit("('"), F.col("user_id_1"), F.lit("', '"), F.col("user_id_2"),
                    F.lit("'), "), F.col("betweenness").cast("string"))
    _write_lines(scores.select("rank", line.alias("value")), path)


def write_community_report(communities: DataFrame, path: str) -> None:
    """One line ``'u1', 'u2', ...`` per community, by size then first member.

    ``communities`` has one row per vertex: user_id, community (least member), size.
    """
    quoted = F.concat(F.lit("'"), F.col("user_id"), F.lit("'"))
    lines = (communities.groupBy("size", "community")
             .agg(F.array_join(F.array_sort(F.collect_list(
                 F.struct(F.col("user_id"), quoted.alias("q")))).getField("q"), ", ")
                  .alias("value")))
    _write_lines(lines, path)
