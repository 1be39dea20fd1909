"""Products of two long tables in the cells of a grid.

Finding what pairs of users or businesses have in common is a sparse matrix product: far
more pairs meet on the way than rows go in.  Here both sides are dealt into ``BLOCKS``
blocks, and each block of one side meets each block of the other in one cell.  A row is
sent ``BLOCKS`` times, however popular its key is, and only finished pairs leave a cell.
Within a cell the pairs are formed a slice at a time, so memory follows the cell's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = 8
#: pairs of rows that a task forms at a time
STEPS = 2_000_000


def block_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def every_block() -> Column:
    """One row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))


def matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions that hold equal values; ``right`` is sorted."""
    first = np.searchsorted(right, left)
    found = np.searchsorted(right, left, "right") - first
    at = np.repeat(np.arange(len(left)), found)
    return at, np.arange(len(at)) + np.repeat(first - np.cumsum(found) + found, found)


def slices(owner: np.ndarray, values: np.ndarray, right: np.ndarray) -> Iterator[slice]:
    """Slices of rows sorted by ``owner`` with about ``STEPS`` matches each, an owner in one slice."""
    if len(owner):
        steps = np.cumsum(np.searchsorted(right, values, "right") - np.searchsorted(right, values))
        ends = np.append(np.flatnonzero(np.diff(owner)) + 1, len(owner))
        cuts = ends[np.append(np.diff(steps[ends - 1] // STEPS) > 0, True)]
        yield from map(slice, np.append(0, cuts[:-1]), cuts)


def numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Positions in the distinct values of a column, and those values in ascending order."""
    coded = column.combine_chunks().dictionary_encode()
    order = pa.compute.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))
