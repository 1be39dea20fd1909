"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

A document's set holds the hashes of its distinct five-word shingles.  Two sets link
when their Jaccard similarity reaches the threshold; linked documents form groups.

1. Equal sets form one class, so exact copies are compared once.
2. Similar sets must share several of their smallest hashes.  Those are shuffled, and
   only classes that share enough of them with another class go on.
3. Of these, classes go on that share enough of *all* their shingles.  Their shared
   shingles, rarest first, give candidate partners.
4. A T-occurrence search verifies each class against its candidates (DivideSkip): the
   candidates' inverted lists are short or long; the short ones are merged by a heap,
   and what stands in enough of them is looked up in the long ones by binary search.
5. Candidates are first the hub of each list, the class whose shingles are held by the
   most others.  That joins a large group of near copies to its original through few
   comparisons; then only pairs from different groups are left.

Defined results: texts without words have an empty set and no group partner; rows with
equal ids are judged each by its own text; a group is named by its smallest id, and a
NULL id never names one that has another.  Hashes have 64 bits: a chance collision
could shift a similarity by one shingle.
"""

from __future__ import annotations

import hashlib
import heapq
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critiq.operators.graph import connected_components
from critiq.llm.rows import put_back, set_aside
from critiq.session import stored

WORDS = 5
#: two sets link from this percentage of their union on
PERCENT = 75
CANDIDATES_A_SEARCH = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2 ** 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2 ** 62, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    return (np.cumprod(np.full(size, _BASE, np.uint64)),
            np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)))


def scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    edge = np.diff(np.concatenate(([1], _SPACE[data], [1])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = powers(1 << int(len(data)).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[:len(data)])))
    words = scramble((total[end] - total[start]) * inverse[start])
    count = min(len(words), WORDS)
    last = len(words) - count + 1
    joined = np.full(last, np.uint64(count))
    for i in range(count):
        joined += words[i:i + last] * _PLACE[i]
    return np.unique(scramble(joined))


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` must share with any set it links with."""
    return -(-PERCENT * n // 100)


def linked(common: int, a: int, b: int) -> bool:
    return 100 * common >= PERCENT * (a + b - common)


def set_class(found: np.ndarray) -> str | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest() if len(found) else None


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, print, n_shingles and the class of equal sets (NULL for an empty set)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": batch["print"], "n_shingles": [len(s) for s in sets],
                                "class": [set_class(s) for s in sets]})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("print")).mapInPandas(
        sign, "doc_id long, print long, n_shingles long, class string")


def guaranteed(n: int) -> int:
    """Of the smallest hashes taken from a set of ``n``, how many a linked set surely shares."""
    return max(1, n // 8)


def shared_counts(documents: DataFrame) -> DataFrame:
    """(key, shared): how many of a class's smallest hashes other classes hold as well.

    Of a set of n hashes the smallest ``n - T + k`` are taken, with T the least overlap
    and k as in ``guaranteed``: at most ``T - k`` common ones lie outside.  ``key`` is
    short for the class; equal keys of different classes only let more classes pass.
    """
    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = {}  # equal sets of a batch are sent once
            for text in batch["text"]:
                found = shingles(text)
                if n := len(found):
                    key = int(set_class(found)[:15], 16)
                    parts[key] = found[:n - least_overlap(n) + guaranteed(n)].view(np.int64)
            if parts:
                yield pd.DataFrame({"hash": np.concatenate(list(parts.values())),
                                    "key": np.repeat(list(parts), [len(h) for h in parts.values()])})

    holders = Window.partitionBy("hash")
    return (documents.select("text").mapInPandas(smallest, "hash long, key long")
            .withColumn("least", F.min("key").over(holders))
            .withColumn("most", F.max("key").over(holders))
            .where("least < most").groupBy("key").agg(F.count("*").alias("shared")))


def promising_sets(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """(class, n, shared, central) of sets that may have a partner.

    ``shared`` holds the hashes that other sets hold too, rarest first; ``central`` is
    the number of sets that hold them, added up.
    """
    classes = (signed.where(F.col("class").isNotNull()).groupBy("class")
               .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
               .withColumn("key", F.conv(F.substring("class", 1, 15), 16, 10).cast("long")))
    overlap = F.ceil(F.col("n") * PERCENT / 100)
    passed = stored(classes.join(shared_counts(documents), "key")
                    .where(F.col("shared") >= F.greatest(F.lit(1), F.floor(overlap / 8)))
                    .select(F.col("doc_id").alias("chosen"), "class", "n",
                            F.monotonically_increasing_id().alias("number")), "classes")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(number, found) for text, name, number in zip(
                batch["text"], batch["class"], batch["number"], strict=True)
                if set_class(found := shingles(text)) == name]  # others may bear the same id
            if sets:
                yield pd.DataFrame({"number": np.repeat([x for x, _ in sets], [len(f) for _, f in sets]),
                                    "hash": np.concatenate([f for _, f in sets]).view(np.int64)})

    entries = (documents.select("doc_id", "text")
               .join(passed, F.col("doc_id").eqNullSafe(F.col("chosen")))
               .select("text", "class", "number").mapInPandas(spread, "number long, hash long"))
    holders = F.count("*").over(Window.partitionBy("hash")).alias("holders")
    ranked = (entries.select("number", "hash", holders).where("holders > 1")
              .groupBy("number")  # at most a text's own shingles
              .agg(F.sort_array(F.collect_set(F.struct("holders", "hash"))).alias("ranked")))
    return (ranked.join(passed, "number").where(F.size("ranked") >= overlap)
            .select("class", "n", F.col("ranked.hash").alias("shared"), F.aggregate(
                "ranked", F.lit(0).cast("long"), lambda sum, x: sum + x["holders"]).alias("central")))


def occurrences(query: list[int], lists: list[list[int]], needed: int) -> dict[int, int]:
    """Candidates that occur in at least ``needed`` of the query's inverted lists.

    ``lists`` has the sorted candidates of each query element.  Of the longest lists
    fewer than ``needed`` are set aside: a result must occur ``needed`` less that many
    times in the short ones, which a heap merges; the long ones are searched for it.
    """
    lists = sorted((x for x in lists if x), key=len)
    if len(lists) < needed:
        return {}
    longest = len(lists[-1])
    aside = min(needed - 1, int(needed / (0.01 * log2(longest + 1) + 1)))
    short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
    found = {}
    for candidate, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        if count >= needed - aside:
            for entries in long:
                at = bisect_left(entries, candidate)
                count += at < len(entries) and entries[at] == candidate
            if count >= needed:
                found[candidate] = count
    return found


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) of classes that link."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for name, n, query, group in zip(batch["a"], batch["n"], batch["shared"],
                                             batch["candidates"], strict=True):
                lists = {element: [] for element in query}
                for i, other in enumerate(group):
                    for element in other["shared"]:
                        if element in lists:
                            lists[element].append(i)
                for i, common in occurrences(query, list(lists.values()), least_overlap(n)).items():
                    if linked(common, n, group[i]["n"]):
                        links.append((name, group[i]["b"]))
            yield pd.DataFrame(links, columns=["a", "b"])

    place = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    return (pairs.withColumn("part", F.floor(place / CANDIDATES_A_SEARCH))
            .join(sets.withColumnRenamed("class", "b"), "b")
            .groupBy("a", "part")  # a bounded number of candidates
            .agg(F.collect_list(F.struct("b", "n", "shared")).alias("candidates"))
            .join(sets.withColumnRenamed("class", "a"), "a")
            .select("a", "n", "shared", "candidates")
            .mapInPandas(search, "a string, b string"))


def groups(sets: DataFrame) -> DataFrame:
    """(v, component): classes that links connect, each with its group's least class."""
    first = F.size("shared") - F.ceil(F.col("n") * PERCENT / 100) + 1
    lists = stored(sets.select("class", "n", "central", F.size("shared").alias("size"), F.posexplode(
        F.slice("shared", F.lit(1), first.cast("int"))).alias("at", "hash"))
        .select("hash", "class", "n", "central", (F.col("size") - F.col("at")).alias("rest")), "lists")
    # where two sets first meet, what is left of either must hold their whole overlap
    fits = F.expr(f"{100 + PERCENT} * least(l.rest, r.rest) >= {PERCENT} * (l.n + r.n)")
    hubs = (lists.groupBy("hash").agg(F.max(F.struct("central", "class", "n", "rest")).alias("hub"))
            .select("hash", "hub.*"))
    near = (lists.alias("l").join(hubs.alias("r"), "hash").where(fits & F.expr("l.class != r.class"))
            .select(F.col("l.class").alias("a"), F.col("r.class").alias("b")).distinct())
    links = stored(verify(near, sets), "links")
    found = stored(connected_components(links, sets.select(F.col("class").alias("v"))), "groups")
    # what the hubs did not join: pairs that meet in a list but not in a group
    grouped = lists.join(found.withColumnRenamed("v", "class"), "class").drop("central")
    mixed = (grouped.groupBy("hash").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("hash"))
    left = grouped.join(mixed, "hash")
    pairs = (left.alias("l").join(left.alias("r"), "hash")
             .where(fits & F.expr("l.component < r.component"))
             .select(F.col("l.class").alias("a"), F.col("r.class").alias("b")).distinct())
    more = stored(verify(pairs, sets), "links")
    if more.isEmpty():
        return found
    return connected_components(links.unionByName(more), sets.select(F.col("class").alias("v")))


def grouped(documents: DataFrame) -> DataFrame:
    """doc_id, print, n_shingles and ``group`` (NULL for texts without words)."""
    signed = stored(signatures(documents), "signatures")
    sets = stored(promising_sets(documents, signed), "sets")
    found = groups(sets).select(F.col("v").alias("class"), "component")
    return (signed.join(found, "class", "left")
            .select("doc_id", "print", "n_shingles", F.coalesce("component", "class").alias("group")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id of each document's group.

    ``documents`` has the columns ``doc_id`` and ``text``; others are ignored.
    """
    named = grouped(documents)
    smallest = (named.where("group IS NOT NULL").groupBy("group")
                .agg(F.min("doc_id").alias("component_id")))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The row of the smallest id of each group, and every row without words."""
    named = stored(grouped(documents), "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "print"))
    chosen = (named.where("group IS NOT NULL").groupBy("group").agg(first.alias("row")).select("row.*")
              .unionByName(named.where("group IS NULL").select(
                  F.col("doc_id").isNull().alias("nameless"), "doc_id", "print").distinct())
              .select(F.col("doc_id").alias("chosen"), "print"))
    kept = (set_aside(documents, doc_id=F.col("doc_id"), mark=F.xxhash64("text"))
            .join(chosen, F.expr("doc_id <=> chosen AND mark = print"), "left_semi"))
    repeated = named.where("group IS NOT NULL").groupBy("doc_id", "print").count().where("count > 1")
    if not repeated.isEmpty():  # whole rows that repeat
        kept = kept.dropDuplicates(["doc_id", "mark"])
    return kept.select(*put_back(documents))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
