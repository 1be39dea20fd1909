"""Readers and cleaning of the raw inputs.

Inputs come as Parquet, JSON lines or header-carrying CSV.  Exported CSV files
are often concatenations of several files, each starting with its own header
line, so every reader drops *every* header row, not only the first.  All
readers use declared schemas, so a scan reads only the columns a query keeps
(Catalyst prunes the rest) and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.sources.schemas import (BUSINESS_SCHEMA, INTERACTION_SCHEMA,
                                    RATING_SCHEMA, RATING_TEXT_SCHEMA,
                                    REVIEW_SCHEMA)

HEADER_TOKEN = "user_id"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _format_of(path: str) -> str:
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".json") or lowered.endswith(".jsonl"):
        return "json"
    if lowered.endswith(".csv") or lowered.endswith(".txt"):
        return "csv"
    return "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Scan ``path`` with a declared schema.

    JSON uses FAILFAST, so a malformed record fails the job; a missing key is a
    NULL.  CSV is read without quote handling, every field as declared; a
    truncated line yields NULLs for its missing fields, which the cleaning
    steps then drop.
    """
    fmt = fmt or _format_of(path)
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return reader.option("quote", "").option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def is_header_row(column: str = "user_id", token: str = HEADER_TOKEN) -> Column:
    """True for a repeated header line: the first field equals the header token."""
    return F.col(column).eqNullSafe(F.lit(token))


def drop_header_rows(df: DataFrame, column: str = "user_id",
                     token: str = HEADER_TOKEN) -> DataFrame:
    """Remove every header line of concatenated exports."""
    return df.where(~is_header_row(column, token))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REVIEW_SCHEMA)


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BUSINESS_SCHEMA)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw interaction rows (user_id, business_id), header rows still present."""
    return read_table(spark, path, INTERACTION_SCHEMA)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Raw rating rows (user_id, business_id, stars), header rows still present.

    From CSV the stars column is read as text and cast after the header rows are
    removed, so the literal header word never meets the numeric cast.
    """
    if _format_of(path) == "csv":
        raw = drop_header_rows(read_table(spark, path, RATING_TEXT_SCHEMA, "csv"))
        return raw.select("user_id", "business_id",
                          F.expr("try_cast(stars AS DOUBLE)").alias("stars"))
    return read_table(spark, path, RATING_SCHEMA)


def clean_interactions(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs without header rows or truncated lines.

    Ids stay exactly as stored: case-sensitive, untrimmed.
    """
    return (drop_header_rows(raw)
            .where(F.col("business_id").isNotNull())
            .select("user_id", "business_id")
            .distinct())


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One training rating per (user_id, business_id): the highest non-null stars."""
    return (drop_header_rows(raw)
            .where(F.col("stars").isNotNull())
            .groupBy("user_id", "business_id")
            .agg(F.max("stars").alias("stars")))


def test_pairs(raw_test: DataFrame, train: DataFrame) -> DataFrame:
    """Distinct pairs to score with their held-out stars and cold-start flags.

    ``train`` is the cleaned training table.  ``stars`` is the highest non-null
    held-out rating of the pair (null if none).
    """
    pairs = (drop_header_rows(raw_test)
             .groupBy("user_id", "business_id")
             .agg(F.max("stars").alias("stars")))
    users = train.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = train.select("business_id").distinct().withColumn("_known_item", F.lit(True))
    return (pairs.join(users, "user_id", "left")
            .join(items, "business_id", "left")
            .select("user_id", "business_id", "stars",
                    F.col("_known_user").isNull().alias("cold_user"),
                    F.col("_known_item").isNull().alias("cold_business")))
