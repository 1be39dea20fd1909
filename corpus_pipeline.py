"""Cleaning and packing of a text corpus, stage by stage.

Each stage takes the documents that the stage before kept, and its result is written
as Parquet and read again, so a lost executor costs at most the stage at hand:

1. toxic documents go;
2. one document of each group of near duplicates stays;
3. passages that repeat within or across documents are cut out;
4. secrets are replaced by their kind;
5. the texts are tokenized and packed into training sequences.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm import packing, repeats, secrets, shingle_join, toxicity
from critiq.session import stored

#: bytes of a repeated passage, a little under fifty words
PASSAGE_BYTES = 240
#: texts that Spark hands to a Python worker at a time; whole texts are large rows
BATCH_TEXTS = 1000


def in_small_batches(stage: Callable) -> Callable:
    """``stage`` with batches of ``BATCH_TEXTS`` rows, which bound the memory beside the JVM's heap."""
    @functools.wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, sf_dir)
    return bounded


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where they have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score("text", model) < toxicity.TOXIC_SCORE)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.one_of_each_group(docs)


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_length(repeats.remove_repeats(docs, PASSAGE_BYTES))


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_length(secrets.redact(docs))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
