"""Brute-force reference implementations used by the tests (plain Python)."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict


def frequent_itemsets(baskets: list[frozenset], support: int) -> dict[tuple, int]:
    """Level-wise exhaustive counting: every itemset with support >= ``support``."""
    out: dict[tuple, int] = {}
    level = Counter(i for b in baskets for i in b)
    current = {(i,): c for i, c in level.items() if c >= support}
    k = 1
    while current:
        out.update(current)
        items = sorted({i for s in current for i in s})
        frequent_k = set(current)
        counts: Counter = Counter()
        for b in baskets:
            mine = sorted(i for i in b if i in set(items))
            for combo in itertools.combinations(mine, k + 1):
                if all(sub in frequent_k for sub in itertools.combinations(combo, k)):
                    counts[combo] += 1
        current = {s: c for s, c in counts.items() if c >= support}
        k += 1
    return out


def baskets_from(pairs, key_first: bool = True) -> list[frozenset]:
    groups = defaultdict(set)
    for a, b in pairs:
        if key_first:
            groups[a].add(b)
        else:
            groups[b].add(a)
    return [frozenset(v) for v in groups.values()]


def bfs_counts(adj: dict, root) -> dict:
    """Distance and number of shortest paths from ``root`` to every reachable vertex."""
    dist, sigma = {root: 0}, {root: 1}
    frontier = [root]
    while frontier:
        nxt = {}
        for v in frontier:
            for w in adj[v]:
                if w not in dist or dist[w] == dist[v] + 1:
                    if w not in dist:
                        nxt[w] = 0
                        dist[w] = dist[v] + 1
                    if dist[w] == dist[v] + 1:
                        nxt[w] = nxt.get(w, 0) + sigma[v]
        sigma.update(nxt)
        frontier = list(nxt)
    return {v: (dist[v], sigma[v]) for v in dist}


def edge_betweenness(edges: list[tuple]) -> dict:
    """Pair-counting definition: sum over pairs {s, t} of sigma_st(e) / sigma_st."""
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    info = {v: bfs_counts(adj, v) for v in adj}
    out = {}
    for a, b in edges:
        total = 0.0
        for s in adj:
            for t in adj:
                if s >= t or t not in info[s]:
                    continue
                d_st, sig_st = info[s][t]
                for x, y in ((a, b), (b, a)):
                    if x in info[s] and t in info[y]:
                        dx, sx = info[s][x]
                        dy, sy = info[y][t]
                        if dx + 1 + dy == d_st:
                            total += sx * sy / sig_st
        out[(a, b)] = total
    return out


def components(edges: list[tuple], vertices=None) -> dict:
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    for v in vertices or []:
        adj.setdefault(v, set())
    label = {}
    for v in sorted(adj):
        if v in label:
            continue
        seen = set(bfs_counts(adj, v))
        least = min(seen)
        for w in seen:
            label[w] = least
    return label


def modularity(edges: list[tuple], label: dict) -> float:
    m = len(edges)
    deg = Counter()
    for a, b in edges:
        deg[a] += 1
        deg[b] += 1
    inside = Counter(label[a] for a, b in edges if label[a] == label[b])
    dsum = Counter()
    for v, c in label.items():
        dsum[c] += deg[v]
    return sum(inside[c] / m - (dsum[c] / (2 * m)) ** 2 for c in dsum)
