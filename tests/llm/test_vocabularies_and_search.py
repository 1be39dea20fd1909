"""SentencePiece round trips, tokenizer alignment and ranked search against plain versions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from critiq.llm import alignment, piece_bpe

#: made up for the tests: blanks, markers, names of special tokens and rare signs
ODD = [None, "", " ", "  ", " a", "a ", "a  b   c  ", "▁a▁▁b", "x▁", "<s>hi</s> <0x41> <unk>",
       "é😀漢\n\n  \t x", "\x00a b\x00", "12345 6789", "It's  we'll \n\n go. ", "=" * 900, "same", "same"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_of_no_text_decode_as_in_the_library(spark):
    model_file = tokenizer_file("piece_bpe_32k.model")
    ids = [[0], [1, 300, 2], [259 - 3, 300], None, []]
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = piece_bpe.decode(spark.createDataFrame(list(enumerate(ids)), "n int, ids array<int>"), model_file)
    assert [r.text for r in rows.orderBy("n").collect()] == [model.decode(x or []) for x in ids]


def plain_groups(text, a_size, b_size):
    """Token groups of one text, each with the ids of both tokenizers, by comparing sets of ends."""
    tools = alignment.codec(tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    if not text or "▁" in text:
        return []
    sides = []
    for ids, sizes in ((tools.encoding.encode_ordinary(" " + text), a_size),
                       (tools.table.model.encode(text), b_size)):
        sides.append((ids, np.cumsum([sizes[i] for i in ids]).tolist()))
    both = set(sides[0][1]) & set(sides[1][1])
    groups = []
    for ids, ends in sides:
        parts = [[]]
        for token, end in zip(ids, ends, strict=True):
            parts[-1].append(token)
            if end in both:
                parts.append([])
        groups.append(parts[:-1])
    return list(zip(*groups, strict=True))
