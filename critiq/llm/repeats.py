"""Removal of long byte strings that occur more than once, within or across documents.

A byte goes when a string of ``length`` bytes that covers it also starts elsewhere.

1. Every such string is filed under the least hash of its ``k``-byte substrings, so
   equal strings meet under one key.  Neighbouring strings mostly share their key and
   form a run, so there is one short row for about a hundred strings.
2. Runs that are equal as a whole repeat as a whole.  Of the others, those that share a
   key are fetched once each as text.
3. The texts of a key are searched through a Burrows-Wheeler transform.  Breadth-first
   backward extension finds the places where neighbouring suffixes have common prefixes
   of 0, 1, 2, ... bytes and stops below ``length``; where none was found, the prefix is
   at least that long, and the string repeats.

Texts of a key that exceed a task's block are filed anew under longer substrings, up to
the whole string, so a passage that very many documents share is split without loss.

Defined results: strings are judged on the input, not on what is left; NULL texts are
empty; rows with equal ids are judged each by its own text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critiq.llm.shingle_join import _BYTE, powers, scramble
from critiq.llm.rows import put_back, set_aside
from critiq.session import stored

LENGTH = 400
#: substring sizes under which strings are filed, as parts of the string's length
PARTS = (0.25, 0.6, 0.85, 1.0)
BLOCK_BYTES = 1_000_000
RUN = "doc_id long, print long, at long, strings long, key long, digest long, again boolean"


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    if width == 1:
        return values
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(values.dtype).max,
                                             values.dtype))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


def runs(data: bytes, length: int, k: int) -> tuple[np.ndarray, ...]:
    """(start, strings, key, digest, again) of runs of strings with one key.

    ``again`` tells that the key's substring stands in the run more than once, so that
    the run may repeat itself.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text = np.frombuffer(data, np.uint8)
    power, inverse = powers(1 << len(data).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[text] * power[:len(text)])))
    hashes = scramble((total[k:] - total[:-k]) * inverse[:len(text) - k + 1])
    width = length - k + 1
    least = window_least(hashes, width)
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    size = np.diff(np.append(start, len(least)))
    if size.max() > width:  # periodic text: cut long runs
        parts = -(-size // width)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, size = np.repeat(start, parts) + place * width, np.repeat(size, parts) - place * width
        size = np.minimum(size, width)
    end = start + size - 1 + length
    digest = scramble((total[end] - total[start]) * inverse[start] + size.astype(np.uint64))
    key = least[start]
    again = np.zeros(len(start), bool)
    if not np.diff(np.sort(hashes)).all():
        again = np.array([np.count_nonzero(hashes[a:b] == x) > 1 for a, b, x in zip(
            start, start + size - 1 + width, key, strict=True)])
    return start, size, key.view(np.int64), digest.view(np.int64), again


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of symbols below 257, and its inverse."""
    n, step = len(symbols), 7  # seven symbols fit into one integer
    padded = np.concatenate((symbols + 1, np.zeros(step, np.int64)))
    rank = np.zeros(n, np.int64)
    for i in range(step):
        rank = rank * 258 + padded[i:i + n]
    while True:
        order = np.argsort(rank)
        new = np.concatenate(([0], np.cumsum(np.diff(rank[order]) > 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order, rank
        follow = np.zeros(n, np.int64)
        follow[:max(n - step, 0)] = rank[step:] + 1
        rank = rank * (n + 1) + follow
        step *= 2


def repeated_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that occur twice in ``texts``."""
    symbols = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8).astype(np.int64) + 1
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols[first[1:] - 1] = 0  # ends a text
    order, rank = suffix_order(symbols)
    before = order - 1  # of each row of the transform: the symbol and row of the longer suffix
    letter, longer = np.where(before >= 0, symbols[before], 0), rank[before]
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    low, high = np.concatenate(([0], cuts)), np.append(cuts, len(symbols))
    known = np.zeros(len(symbols) + 1, bool)
    known[0] = known[high] = True
    # intervals of one symbol come first, then one byte is put before each string a round
    for _ in range(1, length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        extends = letter[rows] > 0
        owner, rows = owner[extends], rows[extends]
        group = owner * 257 + letter[rows]
        if len(low) < len(rows):
            by = np.argsort(group, kind="stable")
            group, rows = group[by], rows[by]
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(rows)), bool), group[1:] != group[:-1])))
        low = longer[rows[new]]
        high = low + np.diff(np.append(new, len(rows)))
        fresh = ~known[high]
        low, high = low[fresh], high[fresh]
        known[high] = True
    same = ~known
    places = np.sort(order[same[:-1] | same[1:]])
    found = [places[a:b] - f for a, b, f in zip(np.searchsorted(places, first[:-1]),
                                                np.searchsorted(places, first[1:]), first, strict=False)]
    # prefixes that run over a text's end are not strings of it
    return [f[f <= len(t) - length] for f, t in zip(found, texts, strict=True)]


def spans_of(starts: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive starts as (first, last)."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.concatenate(([0], cut + 1))].tolist(),
                    starts[np.append(cut, len(starts) - 1)].tolist(), strict=True))


def filed_runs(texts: DataFrame, length: int, k: int) -> DataFrame:
    """The runs of all texts; ``texts`` has doc_id, print and text (binary)."""
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["at", "strings", "key", "digest", "again"]
        for batch in batches:
            found = [runs(text, length, k) for text in batch["text"]]
            sizes = [len(f[0]) for f in found]
            if sum(sizes):
                rows = {name: np.concatenate([f[i] for f in found]) for i, name in enumerate(names)}
                ids = batch[["doc_id", "print"]].iloc[np.repeat(np.arange(len(batch)), sizes)]
                yield ids.reset_index(drop=True).assign(**rows)

    return texts.mapInPandas(file, RUN)


def search_texts(texts: DataFrame, length: int) -> DataFrame:
    """(key, digest, first, last): repeated starts in texts that share a key."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None

        def answer() -> pd.DataFrame:
            places = repeated_strings([text for _, _, text in held], length)
            return pd.DataFrame([(key, digest, a, b) for (key, digest, _), starts in
                                 zip(held, places, strict=True) for a, b in spans_of(starts)],
                                columns=["key", "digest", "first", "last"])

        for batch in batches:
            for key, digest, text in batch.itertuples(index=False):
                if size >= BLOCK_BYTES and key != last:
                    yield answer()
                    held, size = [], 0
                held.append((key, digest, text))
                size, last = size + len(text), key
        if held:
            yield answer()

    return (texts.select("key", "digest", "text").repartition("key").sortWithinPartitions("key", "digest")
            .mapInPandas(search, "key long, digest long, first long, last long"))


def repeated_starts(texts: DataFrame, length: int = LENGTH, level: int = 0) -> DataFrame:
    """(doc_id, print, first, last): where strings start that also start elsewhere."""
    k = max(1, int(PARTS[level] * length))
    holders = F.count("*").over(Window.partitionBy("key"))
    shared = stored(filed_runs(texts, length, k).withColumn("holders", holders)
                    .where("holders > 1 OR again").drop("holders"), "runs")
    kinds = (shared.groupBy("key", "digest")
             .agg(F.count("*").alias("n"), F.max("again").alias("again"),
                  F.min(F.struct("doc_id", "print", "at", "strings")).alias("one")))
    found = kinds.where("n > 1").select("key", "digest", F.lit(0).cast("long").alias("first"),
                                        (F.col("one.strings") - 1).alias("last"))
    if level < len(PARTS) - 1:
        several = F.count("*").over(Window.partitionBy("key"))
        needed = (kinds.withColumn("kinds", several).where("kinds > 1 OR (again AND n = 1)")
                  .select("key", "digest", "one.*"))
        fetched = (needed.alias("r").join(texts.alias("t"), F.expr(
            "r.doc_id <=> t.doc_id AND r.print = t.print"))
            .select("key", "digest", F.expr(f"substring(text, int(at) + 1, int(strings) + {length - 1})")
                    .alias("text")))
        pieces = stored(fetched.dropDuplicates(["key", "digest"]), "pieces")
        large = stored(pieces.groupBy("key").agg(F.sum(F.octet_length("text")).alias("bytes"))
                       .where(F.col("bytes") > BLOCK_BYTES).select("key"), "large")
        if large.isEmpty():
            found = found.unionByName(search_texts(pieces, length))
        else:
            deeper = repeated_starts(pieces.join(large, "key").select(
                F.col("key").alias("doc_id"), F.col("digest").alias("print"), "text"), length, level + 1)
            found = (found.unionByName(search_texts(pieces.join(large, "key", "left_anti"), length))
                     .unionByName(deeper.withColumnsRenamed({"doc_id": "key", "print": "digest"})))
    return shared.join(found, ["key", "digest"]).select(
        "doc_id", "print", (F.col("at") + F.col("first")).alias("first"),
        (F.col("at") + F.col("last")).alias("last"))


def kept_bytes(text: bytes, spans: list, length: int) -> tuple[bytes, int]:
    """A text without its repeated strings, and the number of maximal removed runs."""
    if not len(spans):
        return text, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [s["first"] for s in spans], 1)
    np.add.at(change, [s["last"] + length for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), removed


def with_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each of ``documents`` as ``row``, with its text as ``bytes`` and the repeated starts as ``spans``."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    mark = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    spans = (repeated_starts(documents.select("doc_id", mark.alias("print"), text.alias("text")), length)
             .groupBy("doc_id", "print")
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))  # of one text
    return (set_aside(documents, bytes=text, mark=mark)
            .join(spans, F.expr("row.doc_id <=> doc_id AND mark = print"), "left")
            .select("row", "bytes", "spans"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` without the repeated strings of ``text``; all rows and columns stay.

    A character that loses some of its bytes goes as a whole.
    """
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([kept_bytes(t, s if s is not None else [], length)[0].decode("utf-8", "ignore")
                          for t, s in zip(texts, spans, strict=True)], dtype=object)

    cleaned = F.pandas_udf(clean, "string")(F.col("bytes"), F.col("spans"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cleaned)
    return with_spans(documents, length).select(*put_back(documents, {"text": text}))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: sizes, a digest and the text itself."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["bytes"], batch["spans"], strict=True):
                kept, count = kept_bytes(text, spans if spans is not None else [], LENGTH)
                rows.append((len(text), len(text) - len(kept), count, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore")))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_spans(documents).select("row.doc_id", "bytes", "spans").mapInPandas(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
