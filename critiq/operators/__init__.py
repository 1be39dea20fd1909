"""Analytic operators: DataFrame in, DataFrame out.

* ``reviews``       -- current versions, counts, top lists, state statistics, validation.
* ``sketches``      -- approximate distinct counts, quantiles and heavy hitters.
* ``itemsets``      -- baskets, A-Priori levels, two-pass (SON) mining, supports.
* ``similarity``    -- min-hash signatures, LSH bands, exact set-similarity joins.
* ``recommend``     -- rating profiles, similarity weights, neighbourhood and ALS prediction.
* ``graph``         -- co-visit graphs, shortest paths, betweenness, components, communities.
"""
