"""Approximate nearest neighbours by inner product through an inverted multi-index.

Every vector is cut into two halves, and each half is assigned to the nearest of its
own centroids; the pair of centroids is the vector's cell.  With few centroids per
half there are many cells, so a query can be answered from small ones: a heap
walks the centroid pairs by falling sum of their two inner products with the query's
halves, until the cells on the way hold enough vectors, at least as many as the answer
needs.  Those are reranked by the exact inner product.

The centroids are fitted on a bounded sample (``SAMPLE_ROWS`` vectors, drawn by a hash
of the id); every vector is indexed.  Equal vectors are searched once, with as many
of their smallest ids as an answer can hold.  Large cells are split into blocks of
bounded size, and queries stream past the block that a task holds.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite components
take no part; neither do vectors of another length than the most frequent one (of
equally frequent ones the longest); repeated rows count once; ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CENTROIDS = 8
SAMPLE_ROWS = 16_384
#: a query visits cells until they hold this share of the different vectors; vectors
#: without clusters need a large share for a recall of 0.9, clustered ones a small one
SHARE = 0.75
BLOCK_ROWS = 4_096
#: answers that a task merges before it passes them on
HELD_ANSWERS = 100_000


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows that can be searched."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", "embedding")
            .where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
            .dropDuplicates())


def centroids(points: np.ndarray, count: int = CENTROIDS, rounds: int = 15) -> np.ndarray:
    """Centres of ``count`` groups of points, by repeated assignment and averaging."""
    rng = np.random.default_rng(3)
    centres = points[rng.permutation(len(points))[:count]].astype(float)
    for _ in range(rounds):
        owner = nearest_centre(points, centres)
        for i in range(len(centres)):
            mine = points[owner == i]
            if len(mine):
                centres[i] = mine.mean(axis=0)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def cells_by_sum(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by falling ``left[i] + right[j]`` until they hold ``wanted`` vectors."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap = [(-left[a[0]] - right[b[0]], 0, 0)]
    visited, held = [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            visited.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (-left[a[i]] - right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-left[a[i + 1]] - right[b[0]], i + 1, 0))
    return visited


def best_of_block(ids: np.ndarray, matrix: np.ndarray, query: np.ndarray, own: int,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) of a block; equal vectors get equal scores wherever they lie."""
    rough = matrix @ query
    if len(rough) > k + 1:
        bound = np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1]
        near = np.flatnonzero(rough >= bound - 1e-9 * max(1.0, abs(bound)))
    else:
        near = np.arange(len(rough))
    near = near[ids[near] != own]
    score = (matrix[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -score))[:k]
    return ids[near][order], score[order]


def merged_answers(answers: dict[int, list], k: int) -> pd.DataFrame:
    """The k best of each query's (ids, scores) as rows."""
    rows = []
    for query, found in answers.items():
        ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        best = np.lexsort((ids, -scores))[:k]
        rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, queries: DataFrame, k: int = 20,
           share: float = SHARE) -> DataFrame:
    """query_id, rank, vec_id, score of the ``k`` nearest vectors found for each query."""
    points = usable(vectors)
    lengths = points.groupBy(F.size("embedding").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    width = common["width"]
    half = width // 2
    points = points.where(F.size("embedding") == width)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = points.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    # SAMPLE_ROWS vectors at most
    sample = (points.where(F.col("copy") == 1).orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"])
    fitted = np.array(list(sample), float)
    first, second = centroids(fitted[:, :half]), centroids(fitted[:, half:])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["embedding"]).astype(float)
                cell = (nearest_centre(matrix[:, :half], first) * len(second)
                        + nearest_centre(matrix[:, half:], second))
                yield batch.assign(cell=cell)

    members = points.mapInPandas(assign, "vec_id long, embedding array<float>, copy int, cell long")
    sizes = np.zeros(len(first) * len(second), np.int64)
    rows = np.zeros_like(sizes)
    for cell, distinct, total in members.groupBy("cell").agg(  # one row for each cell
            F.sum((F.col("copy") == 1).cast("int")), F.count("*")).toLocalIterator():
        sizes[cell], rows[cell] = distinct, total
    wanted = max(int(np.ceil(share * sizes.sum())), k + 1)  # a query may meet itself
    blocks = np.maximum(1, -(-rows // BLOCK_ROWS))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
                v = np.asarray(vector, float)
                for cell in cells_by_sum(first @ v[:half], second @ v[half:], sizes, wanted):
                    out += [(vec_id, vector, cell, block) for block in range(blocks[cell])]
            yield pd.DataFrame(out, columns=["vec_id", "embedding", "cell", "block"])

    asked = (usable(queries).where(F.size("embedding") == width)
             .mapInPandas(visit, "vec_id long, embedding array<float>, cell long, block long")
             .withColumn("asks", F.lit(True)))
    split = F.element_at(F.lit(blocks.tolist()), F.col("cell").cast("int") + 1)
    held = members.select("vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), split).alias("block"),
                          F.lit(False).alias("asks"))

    def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, parts, matrix = None, [], [], None
        answers: dict[int, list] = {}
        held_now = 0
        for batch in batches:
            for vec_id, vector, cell, block, asks in batch.itertuples(index=False):
                if (cell, block) != at:
                    at, ids, parts, matrix = (cell, block), [], [], None
                if not asks:
                    ids.append(vec_id)
                    parts.append(vector)
                elif parts:
                    if matrix is None:
                        matrix, known = np.stack(parts).astype(float), np.array(ids)
                    answers.setdefault(vec_id, []).append(best_of_block(
                        known, matrix, np.asarray(vector, float), vec_id, k))
                    held_now += 1
            if held_now >= HELD_ANSWERS:
                yield merged_answers(answers, k)
                answers, held_now = {}, 0
        yield merged_answers(answers, k)

    found = (held.unionByName(asked).repartition("cell", "block")
             .sortWithinPartitions("cell", "block", "asks")
             .mapInPandas(rerank, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
