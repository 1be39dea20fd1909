"""Alignment of two tokenizers over the same texts, and how often their tokens pair up.

Tokenizer A splits texts by byte-level BPE, tokenizer B by SentencePiece.  Where a
token of A and a token of B end at the same byte, the text is cut; the tokens between
two cuts form a group, and each token of A in a group is linked with each one of B.
Over a corpus, the links tell which tokens of B stand for a token of A, as is needed to
carry embeddings or teacher scores from one vocabulary to the other.

The cuts come from merging both tokenizers' end offsets in lockstep: one vector of
pointers into A and one into B advance for all documents of a slice at once, and
whatever is finished drops out.  Long documents have a pointer pair for every few
hundred bytes, so that they don't keep a slice waiting.

Corpus-wide counts need no table of all links.  Documents are kept in blocks; a block
asks once for the counts of its different pairs and adds them up for its documents.

Defined results: texts that are NULL, empty, or that B can't give back byte by byte
(they hold the marker ``▁`` itself) have no tokens.  Repeated rows count as documents
of their own; rows with a NULL id keep it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critiq.llm.byte_bpe import WORDS, read_ranks
from critiq.llm.piece_bpe import MARKER, PieceTable, lists, piece_table
from critiq.session import stored

#: bytes that one pair of pointers walks through
STRETCH = 512
#: characters of text aligned at a time, and in one block of documents
SLICE_CHARS, BLOCK_CHARS = 1_000_000, 16_000_000
#: groups with more links than this are counted by their different tokens
LARGE_GROUP = 4096

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
MEASURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@dataclass
class Codec:
    """Both tokenizers, with the byte length of each token."""

    encoding: tiktoken.Encoding
    table: PieceTable
    a_bytes: np.ndarray
    b_bytes: np.ndarray

    def __post_init__(self):
        self.code = np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))
        #: every id as text, followed by the sign after it within and at the end of a group
        self.written = [f"{i}{sign}".encode() for size, last in
                        ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                        for i in range(size) for sign in (",", last)]


@cache
def codec(rank_file: str, model_file: str) -> Codec:
    """A task process's tokenizers."""
    ranks, table = read_ranks(rank_file), piece_table(model_file)
    a_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
    a_bytes[list(ranks.values())] = [len(token) for token in ranks]
    return Codec(tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=ranks,
                                   special_tokens={}),
                 table, a_bytes, np.array([len(piece or b"") for piece in table.pieces]))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray,
                stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and of B that end at the same offset.

    Each stretch of the text reaches from a start to a stop and has its own pointers.
    """
    # an end beyond every stop stands for the end of each list
    a_ends, b_ends = (np.append(ends, np.iinfo(np.int64).max) for ends in (a_ends, b_ends))
    a, b = (np.searchsorted(ends, starts, "right") for ends in (a_ends, b_ends))
    cuts = [(a[:0], b[:0])]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        open_ = np.maximum(a_end, b_end) <= stops
        if not open_.all():
            a, b, stops, a_end, b_end = (x[open_] for x in (a, b, stops, a_end, b_end))
        met = a_end == b_end
        cuts.append((a[met], b[met]))
        a = a + (a_end <= b_end)
        b = b + (b_end <= a_end)
    return tuple(np.sort(np.concatenate(side)) for side in zip(*cuts, strict=True))


@dataclass
class Aligned:
    """Tokens and cuts of a slice of documents, laid end to end."""

    a: np.ndarray
    b: np.ndarray
    #: tokens up to the end of each document, from 0 for the first one's start
    a_stops: np.ndarray
    b_stops: np.ndarray
    #: tokens up to each cut
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def __post_init__(self):
        #: groups up to the end of each document
        self.groups = np.searchsorted(self.a_cuts, self.a_stops, "right")


def align_texts(texts: list[str | None], codec: Codec) -> Aligned:
    a_ids, b_ids, sizes = [], [], []
    for text in texts:
        usable = text and MARKER not in text
        a = np.array(codec.encoding.encode_ordinary(" " + text) if usable else [], np.int64)
        b = codec.table.encode(text if usable else None).astype(np.int64)
        size = int(codec.a_bytes[a].sum())
        if size != codec.b_bytes[b].sum():
            a, b, size = a[:0], b[:0], 0
        a_ids.append(a)
        b_ids.append(b)
        sizes.append(size)
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    ends = np.cumsum(sizes)
    pieces = -(-np.array(sizes) // STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(ends - sizes, pieces) + nth * STRETCH
    a_last, b_last = common_ends(np.cumsum(codec.a_bytes[a]), np.cumsum(codec.b_bytes[b]), starts,
                                 np.minimum(starts + STRETCH, np.repeat(ends, pieces)))
    return Aligned(a, b, np.cumsum([0, *map(len, a_ids)]), np.cumsum([0, *map(len, b_ids)]),
                   a_last + 1, b_last + 1)


def written_groups(slice_: Aligned, codec: Codec) -> Iterator[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_sizes, b_sizes = np.diff(slice_.a_cuts, prepend=0), np.diff(slice_.b_cuts, prepend=0)
    order = np.empty(len(slice_.a) + len(slice_.b), np.int64)
    # in a group, tokens of A follow the earlier tokens of B, tokens of B all of the group's A
    order[np.arange(len(slice_.a)) + np.repeat(slice_.b_cuts - b_sizes, a_sizes)] = 2 * slice_.a
    order[np.arange(len(slice_.b)) + np.repeat(slice_.a_cuts, b_sizes)] = (
        2 * (slice_.b + len(codec.a_bytes)))
    order[slice_.a_cuts + slice_.b_cuts - b_sizes - 1] += 1
    order[slice_.a_cuts + slice_.b_cuts - 1] += 1
    signs = list(map(codec.written.__getitem__, order.tolist()))
    stops = (slice_.a_stops + slice_.b_stops).tolist()
    for start, stop in zip(stops, stops[1:]):
        yield b"".join(signs[start:stop])[:-1]


def linked_pairs(slice_: Aligned, codec: Codec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different linked pairs of each document: document, pair code and number of links."""
    b_size = len(codec.b_bytes)
    a_sizes, b_sizes = np.diff(slice_.a_cuts, prepend=0), np.diff(slice_.b_cuts, prepend=0)
    owner = np.repeat(np.arange(len(slice_.groups) - 1), np.diff(slice_.groups))
    owner = owner * (len(codec.a_bytes) * b_size)
    large = a_sizes * b_sizes > LARGE_GROUP
    partners = np.repeat(np.where(large, 0, b_sizes), a_sizes)  # of each token of A
    first = np.repeat(slice_.b_cuts - b_sizes, a_sizes)
    place = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
    keys = np.sort(np.repeat(slice_.a * b_size + np.repeat(owner, a_sizes), partners)
                   + slice_.b[place])
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(starts, append=len(keys)), keys[starts]
    if large.any():
        more = [(keys, times)]
        for group in np.flatnonzero(large):
            a, a_times = np.unique(slice_.a[:slice_.a_cuts[group]][-a_sizes[group]:],
                                   return_counts=True)
            b, b_times = np.unique(slice_.b[:slice_.b_cuts[group]][-b_sizes[group]:],
                                   return_counts=True)
            more.append(((owner[group] + a[:, None] * b_size + b).ravel(),
                         np.outer(a_times, b_times).ravel()))
        keys, times = (np.concatenate(part) for part in zip(*more, strict=True))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys, times = keys[order][starts], np.add.reduceat(times[order], starts)
    return *np.divmod(keys, len(codec.a_bytes) * b_size), times


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts, about ``SLICE_CHARS`` characters at a time."""
    for batch in batches:
        texts, start, chars = batch.column(1).to_pylist(), 0, 0
        for i, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= SLICE_CHARS or i == len(texts):
                yield batch.column(0).slice(start, i - start), texts[start:i]
                start, chars = i, 0


def align(documents: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Each document's tokens under both tokenizers, and how many lie before each cut."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            part = align_texts(texts, codec(rank_file, model_file))
            groups = np.diff(part.groups)
            columns = [lists(np.split(values.astype(np.int32), stops[1:-1])) for values, stops in (
                (part.a, part.a_stops), (part.b, part.b_stops),
                (part.a_cuts - np.repeat(part.a_stops[:-1], groups), part.groups),
                (part.b_cuts - np.repeat(part.b_stops[:-1], groups), part.groups))]
            yield pa.RecordBatch.from_arrays([ids, *columns],
                                             [c.split()[0] for c in ALIGNED.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(each, ALIGNED)


def measure(documents: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Sizes and digest of each document's alignment, with its different pairs and its block."""
    schema = MEASURES + ", block long, pairs binary, times binary"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chars = TaskContext.get().partitionId() << 33, 0
        for ids, texts in slices(batches):
            tools = codec(rank_file, model_file)
            part = align_texts(texts, tools)
            owner, pairs, times = linked_pairs(part, tools)
            stops = np.searchsorted(owner, np.arange(1, len(texts)))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.diff(part.a_stops)), pa.array(np.diff(part.b_stops)),
                pa.array(np.diff(part.groups)),
                pa.array(np.bincount(owner, times, len(texts)).astype(np.int64)),
                pa.array([hashlib.sha256(text).hexdigest() if text else ""
                          for text in written_groups(part, tools)]),
                pa.array(np.full(len(texts), block)),
                pa.array([x.tobytes() for x in np.split(pairs.astype(tools.code), stops)], pa.binary()),
                pa.array([x.tobytes() for x in np.split(times.astype(np.uint32), stops)], pa.binary()),
            ], [c.split()[0] for c in schema.split(", ")])
            chars += sum(len(text or "") for text in texts)
            if chars >= BLOCK_CHARS:
                block, chars = block + 1, 0

    return documents.select("doc_id", "text").mapInArrow(each, schema)


def pair_counts(measured: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """In how many documents of each block each pair is linked."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(rank_file, model_file).code
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                mine = batch.column(1).filter(pa.array(blocks == block)).to_pylist()
                pairs = np.sort(np.frombuffer(b"".join(mine), code))
                starts = np.flatnonzero(np.diff(pairs.astype(np.int64), prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), block)), pa.array(pairs[starts].astype(np.int64)),
                     pa.array(np.diff(starts, append=len(pairs)))], ["block", "pair", "documents"])

    return measured.select("block", "pairs").mapInArrow(each, "block long, pair long, documents long")


def link_counts(documents: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Each document's alignment measures with the corpus-wide counts of its links.

    A pair's count is the number of documents that hold it linked.  ``n_best`` counts the
    links whose pair has the highest count of its token of A, ``count_sum`` adds up the
    counts of all links.
    """
    measured = stored(measure(documents, rank_file, model_file), "alignments")
    asked = stored(pair_counts(measured, rank_file, model_file), "linked-pairs")
    b_size = len(codec(rank_file, model_file).b_bytes)
    counts = (asked.groupBy("pair").agg(F.sum("documents").alias("total"))
              # a token of A has one row for each token of B at most
              .withColumn("best", F.max("total").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
                          == F.col("total")))
    answers = asked.select("block", "pair").join(counts, "pair")
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        code = codec(rank_file, model_file).code
        pairs, places = np.unique(answers["pair"].to_numpy(), return_index=True)
        total, best = (answers[name].to_numpy()[places] for name in ("total", "best"))
        sums = []
        for mine, times in zip(documents["pairs"].to_pylist(), documents["times"].to_pylist(), strict=True):
            at = np.searchsorted(pairs, np.frombuffer(mine, code))
            times = np.frombuffer(times, np.uint32).astype(np.int64)
            sums.append((int(times[best[at]].sum()), int((times * total[at]).sum())))
        n_best, count_sum = (pa.array(column, pa.int64()) for column in zip(*sums, strict=True))
        return (documents.select(names).append_column("n_best", n_best)
                .append_column("count_sum", count_sum))

    return (measured.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, MEASURES + ", n_best long, count_sum long"))


def document_alignment(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """The 50k byte-level and the 32k piece vocabulary, aligned over every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                       os.path.join(folder, "byte_bpe_50k.tiktoken"),
                       os.path.join(folder, "piece_bpe_32k.model"))
