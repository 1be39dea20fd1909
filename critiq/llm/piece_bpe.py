"""SentencePiece encoding and decoding with a table of the distinct marked words.

SentencePiece writes every space as the marker ``▁`` and puts one before the text.
Where no piece of the vocabulary has a marker after another character, no piece can
cross from one word into the next.  A text then falls apart into marked words, each a
run of markers with the characters up to the next one.  Every distinct marked word is
segmented once; a text's ids are those of its words, joined in their order.

Each task process keeps such a table, of bounded size, beside the texts it encodes, so
nothing is shuffled and no table grows with the corpus.  Whole texts are encoded.

Defined results: NULL and empty texts have no ids and decode to an empty text; NULL ids
decode likewise.  All columns but the text (or ids) pass through unchanged, whatever
their names; repeated rows stay.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: texts encoded at a time, which bounds a task's memory
SLICE = 512


class PieceTable(dict):
    """Marked word without its first marker -> its ids, segmented when a text brings it first."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, limit: int = 1_000_000):
        super().__init__()
        self.model, self.limit = model, limit
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("pieces of this model cross word markers")
        #: bytes that each id stands for; None for the ids of no text
        self.pieces = [None if model.is_control(i) or model.is_unknown(i)
                       else bytes([int(piece[3:5], 16)]) if model.is_byte(i)
                       else piece.replace(MARKER, " ").encode() for i, piece in enumerate(pieces)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        # the model puts back the first marker, but not before an empty text
        ids = self.model.encode(word) if word else [self.model.piece_to_id(MARKER)]
        self[word] = array("i", ids).tobytes()
        return self[word]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        words = marked_words(text.replace(MARKER, " ")) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the marker that encoding put before it."""
        try:
            text = b"".join(map(self.pieces.__getitem__, ids)).decode()
        except (TypeError, UnicodeDecodeError):  # ids that no text encodes to
            return self.model.decode(ids)
        return text.removeprefix(" ")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in MARKED_WORD.findall(" " + text)]
    return text.split(" ")


@cache
def piece_table(model_file: str) -> PieceTable:
    """A task process's table for the model in ``model_file``."""
    return PieceTable(sentencepiece.SentencePieceProcessor(model_file=model_file))


def lists(parts: list[np.ndarray]) -> pa.Array:
    """Arrow lists of 32-bit integers."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*parts, np.zeros(0, np.int32)]))


def with_column(frame: DataFrame, source: str, target: StructField,
                convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``frame`` with column ``source`` replaced by ``target``, converted slice by slice."""
    place = frame.columns.index(source)
    fields = [target if i == place else field for i, field in enumerate(frame.schema.fields)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                columns = [convert(column) if i == place else column
                           for i, column in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, [field.name for field in fields])

    return frame.mapInArrow(each, StructType(fields))


def encode(texts: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``texts`` with the column ``text`` replaced by its token ids."""
    return with_column(texts, text, StructField(ids, ArrayType(IntegerType(), False)),
                       lambda column: lists([*map(piece_table(model_file).encode, column.to_pylist())]))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by the text that the ids stand for."""
    def texts(column: pa.Array) -> pa.Array:
        table, flat = piece_table(model_file), column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().fill_null(0))
        return pa.array([table.decode(part.tolist()) for part in np.split(flat, ends[:-1])]
                        if len(column) else [], pa.string())

    return with_column(encoded, ids, StructField(text, StringType()), texts)


def document_pieces(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document under the 32k piece vocabulary, with digests of both ways."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"),
                     model_file)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return (decode(digests, model_file)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))
