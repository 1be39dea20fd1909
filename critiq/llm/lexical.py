"""Ranked lexical search: the best documents of a corpus for each of many texts.

The documents are read once, keeping how often each term of the searched texts stands
in them, and counted as a whole.  Then every task searches its documents in shards.
For one searched text, the short posting lists of a shard are added up term by term.
Their sums act as one more posting list with a known maximum.  It and the long lists are
then walked document by document, in blocks: a list whose maximum, together with those
of all weaker lists, can't reach the best scores so far opens no documents; it is only
probed for those that other lists bring up, as long as they can still succeed.

A task keeps the best documents of all its shards, so later shards skip more, and hands
on only those.  Scores are 64-bit integers, hence equal wherever they are computed.

Defined results: NULL texts and texts without terms find nothing and are found by
nothing; rows that share an item id are one text with the terms of all of them.
Repeated documents are ranked each; documents with a NULL id count in the statistics
but are not returned.  Both tables may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critiq.session import stored

#: every ASCII sign but letters and digits becomes a blank, letters become lower case
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: bytes of searched text whose terms are held in memory at a time
ITEM_BYTES = 32_000_000
#: documents that are walked before the bound of the best scores is raised
BLOCK = 1024
#: lists with fewer than this share of a shard's documents are added up first
SHORT = 1 / 16
POSTINGS = "doc_id long, n long, terms binary, times binary"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in lower case, in order."""
    return text.encode().translate(FOLDED).split() if text else []


def postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which numbered terms it holds how often."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                terms = terms_of(text)
                found = np.sort(np.fromiter(map(numbers.get, terms, repeat(-1)), np.int32, len(terms)))
                found = found[np.searchsorted(found, 0):]
                starts = np.flatnonzero(np.diff(found, prepend=-1))
                rows.append((len(terms), found[starts].tobytes(),
                             np.diff(starts, append=len(found)).astype(np.int32).tobytes()))
            n, held, times = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(held, pa.binary()),
                 pa.array(times, pa.binary())], ["doc_id", "n", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(each, POSTINGS)


def document_frequencies(held: DataFrame, size: int) -> np.ndarray:
    """In how many documents each numbered term stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32),
                                 minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    rows = (held.select("terms").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # one row for each term at most
    frequencies = np.zeros(size, np.int64)
    frequencies[rows["term"]] = rows["n"]
    return frequencies


class Shard:
    """Posting lists over some documents, with the score that each posting adds."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, terms: int):
        self.ids = batch.column(0).to_numpy(zero_copy_only=False)
        n = batch.column(1).to_numpy()
        held, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).astype(np.int64)
                       for c in (2, 3))
        sizes = [len(x) // 4 for x in batch.column(2).to_pylist()]
        owners = np.repeat(np.arange(len(n)), sizes)
        length = 50 + 50 * n * documents // max(terms, 1)
        order = np.argsort(held, kind="stable")
        self.owners = owners[order]
        self.scores = (weights[held] * (1_000_000_000 * times // (1000 * times + 20 * length[owners])))[order]
        self.stops = np.searchsorted(held[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best for ``terms``, all that reach ``least`` included."""
        lists = [(self.owners[a:z], self.scores[a:z]) for a, z in
                 zip(self.stops[terms], self.stops[terms + 1], strict=True) if z > a]
        short = [x for x in lists if len(x[0]) < SHORT * len(self.ids)]
        lists = [x for x in lists if len(x[0]) >= SHORT * len(self.ids)]
        if short:
            sums = np.bincount(*map(np.concatenate, zip(*short, strict=True)), len(self.ids))
            owners = np.flatnonzero(sums)
            sums = sums[owners].astype(np.int64)  # far below 2 ** 53, so exact
            if len(sums) >= k:  # whole scores are no less than these parts
                least = max(least, int(np.partition(sums, -k)[-k]))
            if len(sums):
                lists.append((owners, sums))
        lists.sort(key=lambda x: x[1].max())
        reach = np.cumsum([0, *(x[1].max() for x in lists)])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(self.ids), BLOCK):
            first = max(int(np.searchsorted(reach, least)) - 1, 0)  # weaker lists can't succeed alone
            total = np.zeros(BLOCK, np.int64)
            for owners, scores in lists[first:]:
                a, z = np.searchsorted(owners, (start, start + BLOCK))
                total[owners[a:z] - start] += scores[a:z]
            near = np.flatnonzero(total)
            total = total[near]
            for i in range(first - 1, -1, -1):
                hopeful = total + reach[i + 1] >= least
                near, total = near[hopeful], total[hopeful]
                if not len(near):
                    break
                owners, scores = lists[i]
                at = np.minimum(np.searchsorted(owners, near + start), len(owners) - 1)
                total = total + scores[at] * (owners[at] == near + start)
            reached = total >= least
            found.append((near[reached] + start, total[reached]))
            if sum(len(x[0]) for x in found) >= k:
                owners, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                least = max(least, int(np.partition(scores, -k)[-k]))
                found = [(owners[scores >= least], scores[scores >= least])]
        owners, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return self.ids[owners], scores


def search_block(documents: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """The best documents of each task for each of ``items``, a table with item_id and text."""
    texts: dict[int | None, set[bytes]] = {}
    for item_id, text in zip(items["item_id"], items["text"], strict=True):
        texts.setdefault(None if pd.isna(item_id) else int(item_id), set()).update(terms_of(text))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    searched = {item_id: np.array(sorted(map(numbers.get, terms)), np.int64)
                for item_id, terms in texts.items() if terms}
    held = stored(postings(documents, numbers), "postings")
    count, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                        for df in document_frequencies(held, len(numbers)).tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {item_id: (none, none) for item_id in searched}
        for batch in batches:
            shard = Shard(batch, weights, count, total)
            for item_id, terms in searched.items():
                ids, scores = best[item_id]
                more, their = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.concatenate([ids, more]), np.concatenate([scores, their])
                order = np.lexsort((ids, -scores))[:k]
                best[item_id] = ids[order], scores[order]
        for item_id, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids),
                                              pa.array(scores)], ["item_id", "doc_id", "score"])

    return held.where("doc_id is not null and octet_length(terms) > 0").mapInArrow(search, FOUND)


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item, best first, ties by document id."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        best = search_block(documents, part.select("item_id", "text").toPandas(), k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by their words."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
