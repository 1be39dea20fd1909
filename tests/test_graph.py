"""Graph queries against brute-force definitions, on sf0.01 and the seven-vertex graph."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from critiq.operators import graph as gr
from critiq.plans import catalog
from tests import brute
from tests.conftest import data_dir

SEVEN = [("A", "B"), ("A", "C"), ("B", "C"), ("B", "D"), ("D", "E"), ("D", "F"), ("D", "G"),
         ("E", "F"), ("F", "G")]


@pytest.fixture(scope="module")
def edges(spark):
    rows = catalog.user_cooccurrence_edges(spark, data_dir("sf0.01")).collect()
    return [(r.user_id_1, r.user_id_2) for r in rows]


def _coded(spark, pairs):
    df = spark.createDataFrame(pairs, "src string, dst string")
    return gr.index_graph(df)


def test_seven_vertex_betweenness_and_modularity(spark):
    coded, index = _coded(spark, SEVEN)
    scores = gr.decode(gr.edge_betweenness(coded), index, {"a": "x", "b": "y"}).collect()
    got = {(r.x, r.y): r.betweenness for r in scores}
    assert got == pytest.approx({("B", "D"): 12.0, ("A", "B"): 5.0, ("B", "C"): 5.0,
                                 ("D", "E"): 4.5, ("D", "G"): 4.5, ("D", "F"): 4.0,
                                 ("E", "F"): 1.5, ("F", "G"): 1.5, ("A", "C"): 1.0})
    # without the edge B-D the graph falls into two parts
    cut = gr.remove_top_edge(coded, gr.edge_betweenness(coded))
    parts = gr.connected_components(cut)
    labels = {r.user_id: r.community for r in catalog._vertex_ids(parts, index).collect()}
    assert labels == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "F": "D", "G": "D"}
    q = gr.modularity(coded, parts.select("v", F.col("component").alias("community"))).first()
    assert q.modularity == pytest.approx(brute.modularity(SEVEN, labels))


@pytest.mark.parametrize("batches", [None, 3])
def test_searching_by_joins_gives_the_same_betweenness(spark, batches):
    coded, _ = _coded(spark, [*SEVEN, ("H", "I"), ("I", "J")])
    held = {(r.a, r.b): r.betweenness for r in gr.edge_betweenness(coded).collect()}
    joined = gr.edge_betweenness(coded, batches=batches, held_edges=0).collect()
    assert {(r.a, r.b): r.betweenness for r in joined} == pytest.approx(held)


@pytest.mark.parametrize("batches", [None, 3])
def test_searching_by_joins_gives_the_same_path_counts(spark, batches):
    coded, _ = _coded(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("x", "y")])
    found = sorted(map(tuple, gr.shortest_path_counts(coded).collect()))
    joined = gr.shortest_path_counts(coded, batches=batches, held_edges=0).collect()
    assert found == sorted(map(tuple, joined))
    assert len(found) == 5 * 4 + 2 and (0, 4, 3, 2.0) in found


def test_neighbours_are_listed_once_for_all_searches():
    path = gr.neighbour_lists(np.array([[0, 1, 2], [1, 2, 3]]), 4)
    assert [gr.path_credits(path, root, np.zeros(4, bool)).tolist() for root in (0, 1)] == [[3, 2, 1], [1, 2, 1]]


def test_one_search_serves_a_vertex_and_its_leaves():
    star = gr.neighbour_lists(np.array([[0, 0, 0], [1, 2, 3]]), 4)
    leaves = gr.leaves_of(star)
    assert leaves.tolist() == [False, True, True, True]
    # each edge lies on the paths between its leaf and the three others, seen from both ends
    assert gr.path_credits(star, 0, leaves).tolist() == [6, 6, 6]


def test_searches_are_spread_whatever_the_number_of_shuffle_partitions(spark):
    coded, _ = _coded(spark, SEVEN)
    tasks, before = 4 * spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        assert gr.shortest_path_counts(coded).rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_graph_without_edges_has_no_betweenness(spark):
    none = spark.createDataFrame([], "a long, b long")
    assert gr.edge_betweenness(none).collect() == []


def test_betweenness_matches_pair_counting(spark, edges):
    truth = brute.edge_betweenness(edges)
    rows = catalog.betweenness_report(spark, data_dir("sf0.01")).collect()
    got = {(r.user_id_1, r.user_id_2): r.betweenness for r in rows}
    assert set(got) == set(truth)
    assert all(abs(got[e] - truth[e]) < 1e-6 for e in truth)
    ranks = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(rows) + 1))
    keys = [(-round(r.betweenness, 9), r.user_id_1, r.user_id_2) for r in ranks]
    assert keys == sorted(keys)


def test_shortest_paths_match_bfs(spark, edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    truth = {(s, t): v for s in adj for t, v in brute.bfs_counts(adj, s).items() if t != s}
    rows = catalog.shortest_path_counts(spark, data_dir("sf0.01")).collect()
    assert {(r.root, r.target): (r.distance, r.paths) for r in rows} == truth


def test_components_and_modularity(spark, edges):
    labels = brute.components(edges)
    rows = catalog.user_graph_components(spark, data_dir("sf0.01")).collect()
    assert {r.user_id: r.component for r in rows} == labels
    q = catalog.component_modularity(spark, data_dir("sf0.01")).first()
    assert q.edges == len(edges)
    assert q.components == len(set(labels.values()))
    assert q.modularity == pytest.approx(brute.modularity(edges, labels))


def test_community_listing_orders_by_size_then_first_member(spark):
    membership = spark.createDataFrame([(5, 5), (6, 5), (7, 5), (1, 1), (2, 1), (3, 3), (4, 3)],
                                       "v long, component long")
    rows = gr.community_listing(membership).orderBy("position").collect()
    assert [(r.members, r.position) for r in rows] == [([1, 2], 1), ([3, 4], 2), ([5, 6, 7], 3)]


def test_adjacency_lists_sorted_neighbours(spark, edges):
    truth = {}
    for a, b in edges:
        truth.setdefault(a, []).append(b)
        truth.setdefault(b, []).append(a)
    rows = catalog.user_graph_adjacency(spark, data_dir("sf0.01")).collect()
    assert {r.user_id: (r.neighbours, r.degree) for r in rows} == {
        v: (sorted(ns), len(ns)) for v, ns in truth.items()}


def test_removing_the_top_edge(spark, edges):
    truth = brute.edge_betweenness(edges)
    top = min(truth, key=lambda e: (-round(truth[e], 9), e))
    rows = catalog.remove_top_betweenness_edge(spark, data_dir("sf0.01")).collect()
    assert {(r.user_id_1, r.user_id_2) for r in rows} == set(edges) - {top}
    assert all(abs(r.betweenness - truth[r.user_id_1, r.user_id_2]) < 1e-6 for r in rows)


def test_edges_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e")], "src string, dst string")
    coded, index = gr.index_graph(rows.mapInArrow(count, rows.schema))
    assert {tuple(r) for r in coded.collect()} == {(0, 1), (1, 2), (3, 4)} and index.count() == 5
    assert computed.value == 3


def test_both_directions_take_one_pass(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(0, 1), (1, 2)], "a long, b long")
    both = gr.directed(edges.mapInArrow(count, edges.schema)).collect()
    assert {tuple(r) for r in both} == {(0, 1), (1, 0), (1, 2), (2, 1)}
    assert computed.value == 2
