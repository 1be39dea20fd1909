"""Declared schemas of the inputs.  Readers never infer types."""

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

#: review versions with the period in which each was the valid one
HISTORY_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
    *REVIEW_SCHEMA.fields[1:-1],
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("price_range", T.IntegerType()),
        T.StructField("accepts_cards", T.BooleanType()),
        T.StructField("wifi", T.StringType()),
    ])),
])

INTERACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

# CSV exports carry every field as text; numbers are cast after the header rows go.
RATING_TEXT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
])
