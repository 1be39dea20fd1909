"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A text is split into words by the tokenizer's pattern, and merges never cross words,
so equal words are encoded once.  The new words of a batch are laid end to end as
bytes; an inverted index leads from mergeable token pairs to the positions where they
stand.  Every word sees its merges in rank order, and only the pairs that touch a
merged position are looked up and indexed anew.

Encoding runs where the texts lie: each worker process keeps a cache of bounded size
from words to their token ids, so there is no shuffle.  Whole texts are encoded.

Defined results: NULL texts are treated as empty, empty texts have no tokens; very
long words cost time in proportion to their length (times its logarithm).
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

#: Unicode white space, spelt out because libraries disagree on control characters
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: a space before white space or the text's end may belong to a word that began earlier
UNSAFE_SPACE = re.compile(rf" (?![^{BLANK}])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words under one vocabulary."""

    #: words of more bytes than this are replayed one merge at a time
    LONG = 64

    def __init__(self, ranks: dict[bytes, int]):
        #: no token; stands between words, so that no pair reaches over it
        self.gap = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        #: pair of tokens, as one number, -> rank of the token that it forms
        self.merges = {ranks[token[:cut]] * (self.gap + 1) + ranks[token[cut:]]: rank
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(self.merges))
        self.formed = np.array([self.merges[pair] for pair in self.pairs.tolist()])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the tokens that pairs form, ``gap`` where they form none."""
        pair = left * (self.gap + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.formed[at], self.gap)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as unsigned 32-bit integers, joined."""
        found = self.encode_short([word if len(word) <= self.LONG else b"" for word in words])
        for i, word in enumerate(words):
            if len(word) > self.LONG:
                found[i] = array("I", self.encode_long(word)).tobytes()
        return found

    def encode_short(self, words: list[bytes]) -> list[bytes]:
        """Replay the merges over all words at once, one range of ranks after the other.

        The index lists where the pairs of a range stand.  As merges don't cross words,
        each round applies the first merge of every word that has one in the range.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words) + 1), np.append(sizes, 0) + 1)  # a gap, then a word
        gaps = np.cumsum(np.append(0, sizes + 1))
        token = np.full(len(owner), self.gap)
        letters = np.ones(len(owner), bool)
        letters[gaps] = False
        token[letters] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        rank = np.append(self.rank_of(token[:-1], token[1:]), self.gap)
        listed = np.zeros(len(token), bool)
        first = np.full(len(words) + 1, np.iinfo(np.int64).max)
        for end in (self.gap >> shift for shift in range(8, -1, -1)):
            index = np.flatnonzero(rank < end)
            listed[index] = True
            while len(index):
                order, word = rank[index] * len(token) + index, owner[index]
                np.minimum.at(first, word, order)
                at = index[first[word] == order]
                first[word] = np.iinfo(np.int64).max
                gone, new = after[at], rank[at]
                following, left = after[gone], before[at]
                token[at], token[gone], rank[gone] = new, -1, self.gap
                after[at], before[following] = following, at
                rank[left], rank[at] = self.rank_of(token[left], new), self.rank_of(new, token[following])
                fresh = left[~listed[left]]
                listed[fresh] = True
                index = np.concatenate((index, fresh))
                stays = rank[index] < end
                listed[index[~stays]] = False
                index = index[stays]
        letters &= token >= 0
        ids = token[letters].astype(np.uint32).tobytes()
        ends = 4 * np.cumsum(np.bincount(owner[letters], minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def encode_long(self, word: bytes) -> list[int]:
        """Replay the merges over one word, each rank at all its places before the next."""
        merge, size = self.merges.get, self.gap + 1
        token = [self.gap, *self.bytes[np.frombuffer(word, np.uint8)].tolist(), self.gap]
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        places: dict[int, list[int]] = {}
        for at, (left, right) in enumerate(zip(token, token[1:])):
            rank = merge(left * size + right)
            if rank is not None:
                places.setdefault(rank, []).append(at)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            positions = sorted(places.pop(rank, ()))
            for done, at in enumerate(positions):
                gone = after[at]
                if merge(token[at] * size + token[gone]) != rank:  # a neighbour took part of it
                    continue
                token[at], token[gone] = rank, -1
                following, left = after[gone], before[at]
                after[at], before[following] = following, at
                earlier = False
                for place, new in ((left, merge(token[left] * size + rank)),
                                   (at, merge(rank * size + token[following]))):
                    if new is not None:
                        if new in places:
                            places[new].append(place)
                        else:
                            places[new] = [place]
                            heapq.heappush(waiting, new)
                        earlier = earlier or new < rank
                if earlier:  # a pair of lower rank arose: it goes first
                    places.setdefault(rank, []).extend(positions[done + 1:])
                    heapq.heappush(waiting, rank)
                    break
        return [t for t in token[1:-1] if t >= 0]


class WordCache:
    """Token ids of texts, encoding each distinct word once.

    A space begins a new word wherever a character other than white space follows, so
    texts are cut there and known chunks need no search for words.  Texts in which a
    space stands elsewhere are searched as a whole.  Ids are kept as unsigned 32-bit
    integers, joined.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 1_000_000):
        self.replay, self.limit = MergeReplay(ranks), limit
        self.words: dict[str, bytes] = {}
        #: chunks of several words, without their leading space
        self.chunks: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Replay the merges over the words that are new."""
        for part in in_slices([w for w in words if w not in self.words], 20_000):
            self.words.update(zip(part, self.replay.encode([w.encode() for w in part]), strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self.words) + len(self.chunks) > self.limit:
            self.words.clear()
            self.chunks.clear()
        split: list[tuple[list[str], list[str]]] = []
        new: dict[str, list[str]] = {}
        for text in texts:
            if UNSAFE_SPACE.search(text or ""):
                split.append((WORDS.findall(text), []))
                continue
            first, *chunks = (text or "").split(" ")
            split.append((WORDS.findall(first), chunks))
            for chunk in set(chunks).difference(self.chunks, new):
                new[chunk] = WORDS.findall(f" {chunk}")
        self.learn({word for words in (*new.values(), *(words for words, _ in split)) for word in words})
        known = self.words.__getitem__
        for chunk, words in new.items():
            self.chunks[chunk] = b"".join(map(known, words))
        for words, chunks in split:
            yield np.frombuffer(b"".join((*map(known, words), *map(self.chunks.__getitem__, chunks))),
                                np.uint32)


def in_slices(items: list, size: int = 256) -> Iterator[list]:
    for start in range(0, len(items), size):
        yield items[start:start + size]


@cache
def codec(rank_file: str) -> tuple[WordCache, list[bytes], list[bytes]]:
    """A task process's encoder, with the bytes and the decimal form of each token id."""
    ranks = read_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return WordCache(ranks), tokens, [str(i).encode() for i in range(len(tokens))]


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, digests of the ids and the decoded bytes."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks, tokens, decimals = codec(rank_file)
        for batch in batches:
            rows = []
            for texts in in_slices(list(batch["text"])):
                for ids in chunks.encode(texts):
                    plain = ids.tolist()
                    rows.append((len(plain),
                                 hashlib.sha256(b" ".join(map(decimals.__getitem__, plain))).hexdigest(),
                                 hashlib.sha256(b"".join(map(tokens.__getitem__, plain))).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, tables_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      os.path.join(folder, "byte_bpe_50k.tiktoken"))
