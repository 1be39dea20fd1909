"""Packing documents into training sequences beside their lexical neighbours.

Every document is tokenized and ends with a separator.  Its full windows become
sequences of their own; the rest, shorter than a window, is packed with others.
Documents are dealt to shards by a hash sketch of their tokens, so related ones
tend to meet.  Each shard has an inverted index with BM25 weights, whose document
frequencies count the whole corpus.  A seed document opens a window; its most
telling tokens retrieve unused neighbours, which fill the window from the best match
down.  The last one is cut at the window's end and opens the next window.

What is left at the end of a task is cut into sequences whose lengths are powers of
two, so no sequence needs padding.  Shards have a fixed number of documents,
whatever the size of a group of equal documents.

Defined results: NULL and empty texts consist of the separator alone; repeated rows
are packed each; rows with a NULL id keep it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm.byte_bpe import WORDS, read_ranks
from critiq.session import stored

WINDOW = 2048
SEPARATOR = 1
SHARD_DOCUMENTS = 2000
QUERY_TERMS = 12
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """A task process's encoder for the vocabulary in the rank file at ``path``."""
    return tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize(documents: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """doc_id, doc_tokens, checksums of the full windows, the remaining ids and their sketch.

    The last row of each task instead holds, in ``counts``, its number of documents and in
    how many of them each token id stands.
    """
    schema = ("doc_id long, doc_tokens long, full array<long>, rest binary, sketch long, "
              "counts binary")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = encoding(rank_file).encode_ordinary
        counts = np.zeros(encoding(rank_file).n_vocab + 1, np.int64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.array([*encode_text(text or ""), SEPARATOR], np.uint32)
                full = len(ids) // window * window
                rest = ids[full:]
                sketch = int((rest * np.uint32(2654435761)).min()) if len(rest) else 0
                rows.append((len(ids), [checksum(ids[i:i + window]) for i in range(0, full, window)],
                             rest.astype("<u4").tobytes(), sketch, None))
                ids.sort()
                counts[ids[np.flatnonzero(np.diff(ids, append=0))] + 1] += 1
            counts[0] += len(rows)
            out = pd.DataFrame(rows, columns=["doc_tokens", "full", "rest", "sketch", "counts"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "doc_tokens": pd.array([None], "Int64"),
                            "full": [None], "rest": [None], "sketch": pd.array([None], "Int64"),
                            "counts": [counts.tobytes()]})

    return documents.select("doc_id", "text").mapInPandas(encode, schema)


def document_frequencies(tokenized: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each token id stands."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(part, np.int64) for batch in batches for part in batch["counts"])
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": np.atleast_1d(total)[used]})

    # one row for each id of the vocabulary at most
    rows = (tokenized.select("counts").where("counts is not null").mapInPandas(add_up, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["token"]] = rows["n"]
    return int(counts[0]), counts[1:]


class Shard:
    """Inverted index with BM25 weights over the token lists of one shard."""

    def __init__(self, lists: list[np.ndarray], idf: np.ndarray, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(x) for x in lists])
        terms, owners, weights, self.queries = [], [], [], []
        norm = k1 * (1 - b + b * lengths / max(lengths.mean(), 1))
        for i, ids in enumerate(lists):
            term, count = np.unique(ids, return_counts=True)
            weight = idf[term] * count * (k1 + 1) / (count + norm[i])
            best = np.argsort(-weight, kind="stable")[:QUERY_TERMS]
            self.queries.append(term[best])
            terms.append(term)
            owners.append(np.full(len(term), i))
            weights.append(weight)
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        self.terms, self.owners = term[order], np.concatenate(owners)[order]
        self.weights, self.size = np.concatenate(weights)[order], len(lists)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a telling token with ``seed``, best first."""
        begin = np.searchsorted(self.terms, self.queries[seed])
        end = np.searchsorted(self.terms, self.queries[seed], side="right")
        rows = np.concatenate([np.arange(a, z) for a, z in zip(begin, end, strict=True)])
        score = np.bincount(self.owners[rows], self.weights[rows], self.size) * unused
        found = np.flatnonzero(score > 0)
        return found[np.argsort(-score[found], kind="stable")]


def reading_order(lists: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[int]:
    """The shard's documents, each seed followed by the neighbours that fill its window."""
    shard = Shard(lists, idf)
    unused = np.ones(len(lists), bool)
    filled, seed = 0, 0
    for first in range(len(lists)):
        if not unused[first]:
            continue
        seed = first
        while seed is not None:
            if unused[seed]:
                unused[seed] = False
                filled += len(lists[seed])
                yield seed
            filled %= window
            cut = None
            for near in shard.neighbours(seed, unused):
                unused[near] = False
                filled += len(lists[near])
                yield int(near)
                if filled >= window:  # cut here: its other part opens the next window
                    cut = int(near)
                    break
            seed = cut


def lay_out(documents: Iterator[tuple], idf: np.ndarray, window: int, task: int) -> Iterator[tuple]:
    """Pieces of (doc_id, doc_tokens, ids) in order, cut at window ends and packed gapless."""
    number = 0
    held: list[tuple] = []  # pieces of the open window: doc_id, doc_tokens, start, ids
    filled = 0

    def close(pieces: list[tuple], length: int) -> Iterator[tuple]:
        """One sequence of ``length`` ids from the front of ``pieces``."""
        nonlocal number
        offset = 0
        while offset < length:
            doc_id, total, start, ids = pieces.pop(0)
            part, rest = ids[:length - offset], ids[length - offset:]
            if len(rest):
                pieces.insert(0, (doc_id, total, start + len(part), rest))
            yield (doc_id, start, len(part), checksum(part), total, ((task << 33) + number) * 2 + 1, offset)
            offset += len(part)
        number += 1

    def shards() -> Iterator[list[tuple]]:
        block = []
        for row in documents:
            block.append(row)
            if len(block) == SHARD_DOCUMENTS:
                yield block
                block = []
        if block:
            yield block

    for block in shards():
        for i in reading_order([row[2] for row in block], idf, window):
            doc_id, total, ids = block[i]
            held.append((doc_id, total, total - len(ids), ids))
            filled += len(ids)
            while filled >= window:
                yield from close(held, window)
                filled -= window
    while filled:
        length = 1 << (filled.bit_length() - 1)
        yield from close(held, length)
        filled -= length


def pack(documents: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, each in one sequence at one offset."""
    tokenized = stored(tokenize(documents, rank_file, window), "tokenized")
    total, counts = document_frequencies(tokenized)
    idf = np.log1p((total - counts + 0.5) / (counts + 0.5))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((doc_id, total, np.frombuffer(rest, "<u4")) for batch in batches
                for doc_id, total, rest in zip(batch["doc_id"], batch["doc_tokens"], batch["rest"],
                                               strict=True))
        pieces = []
        for piece in lay_out(rows, idf, window, TaskContext.get().partitionId()):
            pieces.append(piece)
            if len(pieces) == 10_000:
                yield frame(pieces)
                pieces = []
        yield frame(pieces)

    def frame(pieces: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(pieces, columns=[c.split()[0] for c in PIECES.split(", ")])
        return out.astype({"doc_id": "Int64"})

    packed = (tokenized.where(F.octet_length("rest") > 0)
              .select("doc_id", "doc_tokens", "rest", "sketch")
              .repartitionByRange("sketch", "doc_id").sortWithinPartitions("sketch", "doc_id")
              .mapInPandas(fill, PIECES))
    whole = (tokenized.where(F.size("full") > 0)
             .select("doc_id", "doc_tokens", F.posexplode("full").alias("at", "ids_crc32"))
             .select("doc_id", (F.col("at") * F.lit(window).cast("long")).alias("start"),
                     F.lit(window).cast("long").alias("length"), "ids_crc32", "doc_tokens",
                     (F.monotonically_increasing_id() * 2).alias("sequence_id"),
                     F.lit(0).cast("long").alias("offset")))
    return whole.unionByName(packed)


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                os.path.join(folder, "byte_bpe_50k.tiktoken"))
