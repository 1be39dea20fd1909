"""Co-visit graphs: edges, shortest paths, edge betweenness, components, modularity.

Graphs are undirected and unweighted.  Vertices are numbered densely in the
byte order of their ids (``index_graph``), so an edge is ``(a, b)`` with
``a < b`` in both the numbering and the id order, labels are integers, and
every aggregate on them is a fixed-width hash aggregate.

* Shortest paths run as a multi-root breadth-first search.  While the edges fit
  into every task, each task searches from its share of the roots; a larger
  graph takes one join and one reliable checkpoint per level, with roots in
  batches that bound the (root, vertex) state.
* Edge betweenness is Brandes' dependency accumulation over the same search.
* Components use minimum-label propagation with pointer jumping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.ranking import dense_index, ordered_running_sum
from critiq.operators.similarity import set_members, set_similarity_join
from critiq.session import cut_lineage, stored

DECIMALS = 9


# ---------------------------------------------------------------- edges and numbering

def cooccurrence_edges(clean: DataFrame, threshold: int, vertex: str = "user_id",
                       via: str = "business_id") -> DataFrame:
    """Pairs of ``vertex`` ids sharing at least ``threshold`` distinct ``via`` values.

    Returns ``(src, dst, shared)`` with ``src < dst``.  Uses the exact
    prefix-filtered overlap join, so a very popular ``via`` value does not
    emit all pairs of its visitors.
    """
    members = set_members(clean, vertex, via)
    pairs = set_similarity_join(members, threshold, "overlap")
    return pairs.select(F.col("set_1").alias("src"), F.col("set_2").alias("dst"),
                        F.col("common").alias("shared"))


def index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the vertices 0..n-1 in id order; return int edges ``(a, b)`` and the index.

    The edges are read several times, so they are stored first.
    """
    edges = stored(edges.select("src", "dst"), "edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    index = dense_index(ends, "vertex", "vid").withColumn("vid", F.col("vid").cast("long"))
    coded = (edges.select("src", "dst")
             .join(index.select(F.col("vertex").alias("src"), F.col("vid").alias("_a")), "src")
             .join(index.select(F.col("vertex").alias("dst"), F.col("vid").alias("_b")), "dst")
             .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    return cut_lineage(coded), index


def decode(df: DataFrame, index: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace integer vertex columns by their ids (``mapping``: int column -> id column)."""
    out = df
    for col, name in mapping.items():
        out = out.join(index.select(F.col("vid").alias(col), F.col("vertex").alias(name)), col)
    return out


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(src, dst)``, in one pass over the edges."""
    ways = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in ("ab", "ba")]
    return edges.select(F.inline(F.array(*ways)))


def vertices_of(edges: DataFrame) -> DataFrame:
    return directed(edges).select(F.col("src").alias("v")).distinct()


# ---------------------------------------------------------------- components

def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(v, component, size)``: each vertex labelled by the least vertex of its component.

    ``vertices`` (column ``v``) adds vertices that may have no edge left; they
    form their own components.
    """
    adj = cut_lineage(directed(edges))
    verts = vertices_of(edges) if vertices is None else vertices.select("v").distinct()
    labels = cut_lineage(verts.select("v", F.col("v").alias("label")))
    while True:
        spread = (adj.join(labels.withColumnRenamed("v", "src"), "src")
                  .select(F.col("dst").alias("v"), "label"))
        proposed = (labels.unionByName(spread).groupBy("v")
                    .agg(F.min("label").alias("label")))
        hop = proposed.select(F.col("v").alias("label"), F.col("label").alias("_next"))
        jumped = (proposed.join(hop, "label", "left")
                  .select("v", F.least("label", F.coalesce("_next", "label")).alias("label")))
        fresh = cut_lineage(
            jumped.join(labels.withColumnRenamed("label", "_old"), "v")
            .select("v", "label", (F.col("label") != F.col("_old")).alias("_moved")))
        labels = fresh.select("v", "label")
        if fresh.where("_moved").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("v", F.col("label").alias("component"), "size")


# ---------------------------------------------------------------- shortest paths and betweenness

def bfs_levels(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Breadth-first levels from every root at once.

    Level ``d`` is ``(root, v, sigma)``: the vertices at distance ``d`` from
    ``root`` and their number of shortest paths (a double, as counts can
    exceed 64 bits).  A vertex first reached at ``d + 1`` cannot sit at ``d``
    or ``d - 1``, so each level is checked against the two before it only.
    """
    adj = cut_lineage(directed(edges))
    level = cut_lineage(roots.select("root", F.col("root").alias("v"),
                                     F.lit(1.0).alias("sigma")))
    levels = [level]
    previous = None
    while True:
        reached = (level.join(adj.withColumnRenamed("src", "v"), "v")
                   .groupBy("root", F.col("dst").alias("v"))
                   .agg(F.sum("sigma").alias("sigma")))
        seen = level.select("root", "v")
        if previous is not None:
            seen = seen.unionByName(previous.select("root", "v"))
        fresh = cut_lineage(reached.join(seen, ["root", "v"], "left_anti"))
        if fresh.isEmpty():
            return levels
        levels.append(fresh)
        previous, level = level, fresh


STATE_ROWS_PER_BATCH = 200_000_000


def _batches_for(edges: DataFrame) -> int:
    """Root batches keeping (roots in a batch) x (vertices) under the row budget."""
    n = vertices_of(edges).count()
    return max(1, -(-n * n // STATE_ROWS_PER_BATCH))


def _root_batches(vertices: DataFrame, batches: int) -> list[DataFrame]:
    roots = vertices.select(F.col("v").alias("root"))
    if batches <= 1:
        return [roots]
    return [roots.where(F.pmod(F.col("root"), F.lit(batches)) == i) for i in range(batches)]


#: graphs of at most so many edges are held by every task (16 bytes an edge to send)
HELD_EDGES = 2_000_000
#: (root, directed edge) steps that a task keeps at a time
HELD_STEPS = 4_000_000


def shortest_path_counts(edges: DataFrame, batches: int | None = None,
                         held_edges: int = HELD_EDGES) -> DataFrame:
    """``(root, target, distance, paths)`` for every ordered pair of connected vertices.

    Each task searches from its share of the roots.  A graph of more than ``held_edges``
    edges is searched by joins, its roots in batches (by default as many as keep the
    search state under ``STATE_ROWS_PER_BATCH`` rows).
    """
    edges = cut_lineage(edges.select("a", "b"))
    if 0 < edges.count() <= held_edges:
        return _held_path_counts(edges)
    out = None
    batches = batches or _batches_for(edges)
    for roots in _root_batches(vertices_of(edges), batches):
        levels = bfs_levels(edges, roots)
        for d, level in enumerate(levels[1:], start=1):
            part = level.select("root", F.col("v").alias("target"),
                                F.lit(d).alias("distance"), F.col("sigma").alias("paths"))
            out = part if out is None else out.unionByName(part)
    if out is None:
        return edges.sparkSession.createDataFrame(
            [], "root long, target long, distance int, paths double")
    return out


def neighbour_lists(ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each vertex's neighbours begin, the neighbours and the edges to them.

    ``ends`` holds the two ends of each edge, as numbers below ``n``.
    """
    source = np.concatenate((ends[0], ends[1]))
    order = np.argsort(source, kind="stable")
    return (np.searchsorted(source[order], np.arange(n + 1)), np.concatenate((ends[1], ends[0]))[order],
            order % len(ends[0]))


def search_steps(graph: tuple[np.ndarray, np.ndarray, np.ndarray], roots: np.ndarray) -> tuple[list, np.ndarray]:
    """The steps of each level of the search from ``roots``, and each cell's number of shortest paths.

    ``graph`` comes from ``neighbour_lists``.  All roots are searched together; a cell
    stands for a (root, vertex), a step for (upper cell, lower cell, edge).
    """
    start, target, edge = graph
    n = len(start) - 1
    level = np.arange(len(roots)) * n + roots
    paths = np.zeros(len(roots) * n)
    seen = np.zeros(len(paths), bool)
    paths[level], seen[level] = 1.0, True
    steps = []
    while len(level):
        vertex = level % n
        degree = start[vertex + 1] - start[vertex]
        stop = np.cumsum(degree)
        out = np.arange(stop[-1]) + np.repeat(start[vertex] - stop + degree, degree)
        lower = target[out] + np.repeat(level - vertex, degree)
        fresh = np.flatnonzero(~seen[lower])
        upper, lower = np.repeat(level, degree)[fresh], lower[fresh]
        reached = np.bincount(lower, paths[upper], len(paths))
        steps.append((upper, lower, edge[out[fresh]]))
        level = np.flatnonzero(reached)
        paths[level], seen[level] = reached[level], True
    return steps, paths


def leaves_of(graph: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Which vertices have a single edge; of two that have only each other, the second one."""
    start, target, _ = graph
    single = np.diff(start) == 1
    other = target[start[:-1]]
    return single & ~(single[other] & (np.arange(len(single)) < other))


def path_credits(graph: tuple[np.ndarray, np.ndarray, np.ndarray], root: int, leaves: np.ndarray) -> np.ndarray:
    """Each edge's share of the shortest paths from ``root`` and from its leaves, added up.

    All paths of a leaf lead through its neighbour, so one search serves both.
    """
    start, target, edge = graph
    steps, paths = search_steps(graph, np.array([root]))
    passed = np.zeros(len(paths))
    credits = np.zeros(len(edge) // 2)
    for upper, lower, out in reversed(steps):
        credit = paths[upper] * ((1.0 + passed) / np.maximum(paths, 1.0))[lower]
        passed += np.bincount(upper, credit, len(paths))
        credits += np.bincount(out, credit, len(credits))
    own = slice(start[root], start[root + 1])
    own = edge[own][leaves[target[own]]]
    credits *= 1 + len(own)
    credits[own] += np.count_nonzero(paths) - 2  # from the leaf to all others, and not to itself
    return credits


def _held_path_counts(edges: DataFrame) -> DataFrame:
    """``shortest_path_counts`` of a graph whose edges fit into every task."""
    spark = edges.sparkSession
    held = spark.sparkContext.broadcast(edges.toPandas().to_numpy(np.int64).T)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, ends = np.unique(held.value, return_inverse=True)
        ends = ends.reshape(held.value.shape)
        graph = neighbour_lists(ends, len(ids))
        at_once = max(1, HELD_STEPS // (2 * ends.shape[1]))
        for batch in batches:
            roots = np.searchsorted(ids, batch["v"].to_numpy())
            for first in range(0, len(roots), at_once):
                some = roots[first:first + at_once]
                steps, paths = search_steps(graph, some)
                for distance, (_, lower, _) in enumerate(steps, start=1):
                    cells = np.unique(lower)
                    yield pd.DataFrame({"root": ids[some[cells // len(ids)]], "target": ids[cells % len(ids)],
                                        "distance": np.int32(distance), "paths": paths[cells]})

    tasks = 4 * spark.sparkContext.defaultParallelism
    return (vertices_of(edges).repartition(tasks)
            .mapInPandas(search, "root long, target long, distance int, paths double"))


def _held_betweenness(edges: DataFrame) -> DataFrame:
    """``edge_betweenness`` of a graph whose edges fit into every task."""
    spark = edges.sparkSession
    held = spark.sparkContext.broadcast(edges.toPandas().to_numpy(np.int64).T)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, ends = np.unique(held.value, return_inverse=True)
        ends = ends.reshape(held.value.shape)
        graph = neighbour_lists(ends, len(ids))
        leaves = leaves_of(graph)
        total = np.zeros(ends.shape[1])
        for batch in batches:
            roots = np.searchsorted(ids, batch["v"].to_numpy())
            for root in roots[~leaves[roots]]:
                total += path_credits(graph, root, leaves)
        if total.any():
            yield pd.DataFrame({"a": held.value[0], "b": held.value[1], "credit": total})

    tasks = 4 * spark.sparkContext.defaultParallelism
    return (vertices_of(edges).repartition(tasks)
            .mapInPandas(search, "a long, b long, credit double")
            .groupBy("a", "b").agg((F.sum("credit") / 2).alias("betweenness")))


def edge_betweenness(edges: DataFrame, batches: int | None = None,
                     held_edges: int = HELD_EDGES) -> DataFrame:
    """``(a, b, betweenness)``: sum over vertex pairs of the share of shortest paths on the edge.

    Brandes accumulation: a vertex ``w`` at depth ``d`` passes
    ``sigma_v / sigma_w * (1 + delta_w)`` to each parent ``v``; the edge sums of
    all roots are halved (each pair is seen from both ends).  A graph of more than
    ``held_edges`` edges is searched by joins, its roots in batches, as in
    ``shortest_path_counts``.
    """
    edges = cut_lineage(edges.select("a", "b"))
    if 0 < edges.count() <= held_edges:
        return _held_betweenness(edges)
    adj = cut_lineage(directed(edges))
    parts = []
    for roots in _root_batches(vertices_of(edges), batches or _batches_for(edges)):
        levels = bfs_levels(edges, roots)
        delta = None
        for d in range(len(levels) - 1, 0, -1):
            child = levels[d]
            if delta is not None:
                child = child.join(delta, ["root", "v"], "left")
                coeff = (F.lit(1.0) + F.coalesce("delta", F.lit(0.0))) / F.col("sigma")
            else:
                coeff = F.lit(1.0) / F.col("sigma")
            kids = child.select("root", F.col("v").alias("w"), coeff.alias("_c"))
            parents = levels[d - 1].select("root", F.col("v").alias("p"),
                                           F.col("sigma").alias("_sp"))
            credit = cut_lineage(
                kids.join(adj.select(F.col("src").alias("w"), F.col("dst").alias("p")), "w")
                .join(parents, ["root", "p"])
                .select("root", "w", "p", (F.col("_sp") * F.col("_c")).alias("credit")))
            parts.append(credit.groupBy(F.least("w", "p").alias("a"),
                                        F.greatest("w", "p").alias("b"))
                         .agg(F.sum("credit").alias("credit")))
            delta = credit.groupBy("root", F.col("p").alias("v")).agg(
                F.sum("credit").alias("delta"))
    if not parts:
        return edges.select("a", "b").withColumn("betweenness", F.lit(0.0))
    total = parts[0]
    for more in parts[1:]:
        total = total.unionByName(more)
    return total.groupBy("a", "b").agg((F.sum("credit") / 2).alias("betweenness"))


def rank_edges(scores: DataFrame) -> DataFrame:
    """Add ``rank``: betweenness rounded to 9 decimals descending, then (a, b).

    Ranks come from range partitions and per-partition offsets, so no single
    task sees every edge.
    """
    keyed = scores.withColumn("_nb", -F.round("betweenness", DECIMALS)).withColumn("_one", F.lit(1))
    ranked = ordered_running_sum(keyed, ["_nb", "a", "b"], "_one", "_count", "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).drop("_nb", "_one", "_count")


def remove_top_edge(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """The edges without the single one of highest betweenness (ties by (a, b))."""
    top = scores.orderBy(F.round("betweenness", DECIMALS).desc(), "a", "b").limit(1)
    return scores.join(top.select("a", "b"), ["a", "b"], "left_anti")


# ---------------------------------------------------------------- modularity

def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """``Q = sum_c [L_c / m - (D_c / 2m)^2]`` of a partition against the graph ``edges``.

    ``membership`` is ``(v, community)``.  Returns ``(communities, edges, modularity)``;
    modularity is NULL when the graph has no edge.
    """
    degrees = directed(edges).groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("_k"))
    inside = (edges.join(membership.select(F.col("v").alias("a"), F.col("community").alias("_ca")), "a")
              .join(membership.select(F.col("v").alias("b"), F.col("community").alias("_cb")), "b")
              .where(F.col("_ca") == F.col("_cb"))
              .groupBy(F.col("_ca").alias("community")).agg(F.count(F.lit(1)).alias("_l")))
    degree_sums = (membership.join(degrees, "v", "left").groupBy("community")
                   .agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("_d")))
    m = edges.agg(F.count(F.lit(1)).alias("_m"))
    per = degree_sums.join(inside, "community", "left").crossJoin(m)
    term = (F.coalesce("_l", F.lit(0)) / F.col("_m")
            - F.pow(F.col("_d") / (F.lit(2.0) * F.col("_m")), 2))
    return per.agg(F.count(F.lit(1)).alias("communities"),
                   F.first("_m").alias("edges"),
                   F.when(F.first("_m") > 0, F.sum(term)).alias("modularity"))


def community_listing(membership: DataFrame) -> DataFrame:
    """One row per community: its sorted members, size and report position.

    ``membership`` is ``(v, component)``; communities are ordered by size, then
    by their first member.  Each row holds one community's members, so its
    size is that community's.
    """
    listed = (membership.groupBy(F.col("component").alias("community"))
              .agg(F.array_sort(F.collect_list("v")).alias("members"))
              .withColumn("size", F.size("members")))
    keyed = listed.withColumn("_one", F.lit(1))
    ranked = ordered_running_sum(keyed, ["size", "community"], "_one", "_count", "position")
    return ranked.select("community", "members", "size", "position")
