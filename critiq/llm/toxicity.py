"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  A factorization machine also
learns a weight for every *pair* of terms through short factor vectors, so two
words that are harmless apart can raise the score together.  A text's terms are
its distinct lower-cased words and the words' first four letters (inflected forms
share a stem), hashed into a fixed number of buckets.

The model is fitted on a bounded sample of labelled rows (``training_rows``,
drawn by a hash of the id) on the driver; its size is fixed by ``buckets`` and
``factors``.  Scoring is one pass over the texts and needs no shuffle.

Defined results: NULL, empty and word-less texts get the score of a text without
terms; with no usable labels, or labels of one class only, every text gets the
share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

WORD = re.compile(r"\w+")
STEM_LETTERS = 4
HELD_OUT_FOLD = 2
#: standard deviations between a term's toxic texts and their expected number
SURPRISE = 4.0
#: texts scored at a time, which bounds a task's memory
SLICE = 256
#: Scores from here on count as toxic.
TOXIC_SCORE = 0.3


class TermIndex(dict):
    """Word -> its bucket and its stem's bucket, filled on first use, of bounded size."""

    def __init__(self, buckets: int, limit: int = 500_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        whole = zlib.crc32(word.encode("utf-8", "replace")) % self.buckets
        stem = zlib.crc32(b"^" + word[:STEM_LETTERS].encode("utf-8", "replace")) % self.buckets
        self[word] = (whole, stem)
        return self[word]


def text_terms(text: str | None, index: TermIndex) -> list[int]:
    """The distinct buckets of a text's terms."""
    words = set(WORD.findall(text.lower())) if text else ()
    return list({bucket for word in words for bucket in index[word]})


@dataclass
class FactorizationMachine:
    """bias + sum of w_i x_i + sum over pairs of <v_i, v_j> x_i x_j, through a sigmoid."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    values: np.ndarray

    def margins(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of consecutive texts whose terms are concatenated in ``terms``."""
        rows = np.repeat(np.arange(len(lengths)), lengths)
        x = self.values[terms]
        out = self.bias + np.bincount(rows, self.weights[terms] * x, len(lengths))
        for v in self.factors:
            vx = v[terms] * x
            out += 0.5 * (np.bincount(rows, vx, len(lengths)) ** 2
                          - np.bincount(rows, vx * vx, len(lengths)))
        return out

    def scores(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(terms, lengths), -30, 30)))


def fit(term_lists: list, labels: np.ndarray, buckets: int, factors: int = 4,
        steps: int = 1000, batch: int = 256, rate: float = 0.1, sparsity: float = 5e-4,
        seed: int = 11) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the log loss, with linear weights shrunk to 0.

    Only terms count whose share of toxic texts in the sample is too far from the
    overall share to be chance; the others carry noise into long texts.
    """
    rng = np.random.default_rng(seed)
    n = len(labels)
    share = float(np.mean(labels)) if n else 0.0
    model = FactorizationMachine(0.0, np.zeros(buckets), rng.normal(0, 0.01, (factors, buckets)),
                                 np.zeros(buckets))
    clipped = min(max(share, 1e-9), 1 - 1e-9)
    model.bias = float(np.log(clipped / (1 - clipped)))
    if n < 2 or share in (0.0, 1.0):
        return model
    counts, toxic = np.zeros(buckets), np.zeros(buckets)
    for terms, label in zip(term_lists, labels, strict=True):  # a text's terms are distinct
        counts[terms] += 1
        toxic[terms] += label
    surprise = (toxic - counts * share) / np.sqrt(np.maximum(counts, 1) * share * (1 - share))
    model.values = ((counts >= 3) & (np.abs(surprise) >= SURPRISE)).astype(float)
    kept = [np.array([t for t in terms if model.values[t]], np.int64) for terms in term_lists]
    w_sum, v_sum, b_sum = np.full(buckets, 1e-6), np.full((factors, buckets), 1e-6), 1e-6
    for _ in range(-(-steps // -(-n // batch))):
        order = rng.permutation(n)
        for start in range(0, n, batch):
            part = order[start:start + batch]
            lengths = np.array([len(kept[i]) for i in part])
            terms = np.concatenate([kept[i] for i in part])
            rows = np.repeat(np.arange(len(part)), lengths)
            error = model.scores(terms, lengths) - labels[part]
            x = model.values[terms]
            used, place = np.unique(terms, return_inverse=True)
            step = error[rows] * x
            grad = np.bincount(place, step, len(used)) / len(part)
            w_sum[used] += grad ** 2
            pulls = []
            for v in model.factors:
                vx = v[terms] * x
                total = np.bincount(rows, vx, len(part))
                pulls.append(np.bincount(place, step * (total[rows] - vx), len(used)) / len(part))
            pace = rate / np.sqrt(w_sum[used])
            moved = model.weights[used] - pace * grad
            model.weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - sparsity * pace, 0)
            for f, pull in enumerate(pulls):
                v_sum[f, used] += pull ** 2
                model.factors[f, used] -= 0.2 * rate * pull / np.sqrt(v_sum[f, used])
            b_grad = float(error.mean())
            b_sum += b_grad ** 2
            model.bias -= rate * b_grad / b_sum ** 0.5
    return model


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fold whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_FOLD,
                      F.lit(False))


def train(documents: DataFrame, labels: DataFrame, buckets: int = 1 << 17,
          training_rows: int = 10_000) -> FactorizationMachine:
    """Fit on at most ``training_rows`` labelled documents outside the held-out fold."""
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
                           & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def terms(texts: pd.Series) -> pd.Series:
        index = TermIndex(buckets)
        return pd.Series([text_terms(t, index) for t in texts], index=texts.index, dtype=object)

    rows = (documents.select("doc_id", "text")
            # at most training_rows pairs of numbers, so the broadcast has a fixed bound
            .join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.pandas_udf(terms, ArrayType(IntegerType()))("text").alias("terms"),
                    "toxic")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return fit(list(rows["terms"]), rows["toxic"].to_numpy(dtype=float), buckets)


def toxicity_score(text: Column | str, model: FactorizationMachine) -> Column:
    """Score of each text between 0 and 1, over the whole text."""
    buckets = len(model.weights)
    shared: dict[str, TermIndex] = {}

    def score(texts: pd.Series) -> pd.Series:
        index = shared.setdefault("index", TermIndex(buckets))
        scores = [np.zeros(0)]
        for start in range(0, len(texts), SLICE):
            lists = [text_terms(t, index) for t in texts.iloc[start:start + SLICE]]
            lengths = np.array([len(t) for t in lists], np.int64)
            terms = np.fromiter((b for t in lists for b in t), np.int64, int(lengths.sum()))
            scores.append(model.scores(terms, lengths))
        return pd.Series(np.concatenate(scores), index=texts.index)

    return F.pandas_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that shows held-out accuracy."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
