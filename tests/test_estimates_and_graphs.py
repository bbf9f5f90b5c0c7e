"""Estimates against exact answers, sampling laws, and graph results against brute force."""

from __future__ import annotations

import collections
import math

import numpy as np

from aerolap.plans import network
from tests.test_cases import facts


def test_long_chain_is_one_component_and_fully_reached(spark):
    chain = spark.createDataFrame([(i, i + 1, 0.0) for i in range(1, 10)],
                                  "OriginAirportID int, DestAirportID int, Cancelled double")
    assert {r.component_id for r in network.route_components(chain).collect()} == {1}
    hops = {r.airport_id: r.hops for r in network.min_hops_from_hub(chain, source=1).collect()}
    assert hops == {i: i - 1 for i in range(1, 11)}


# A made-up route network: a chain, a branch, a separate pair and a dangling airport.
EDGES = [(1, 2), (2, 3), (3, 1), (1, 2), (3, 4), (5, 6), (6, 5), (2, 7), (7, 7)]


def graph_facts(spark):
    rows = [{"OriginAirportID": a, "DestAirportID": b, "Cancelled": 0.0} for a, b in EDGES]
    rows.append({"OriginAirportID": 8, "DestAirportID": 9, "Cancelled": 1.0})
    rows.append({"OriginAirportID": 10, "DestAirportID": None, "Cancelled": 0.0})
    rows.append({"OriginAirportID": 1, "DestAirportID": 2, "Cancelled": None})
    return facts(spark, rows)


def test_pagerank_matches_power_iteration(spark):
    before = (spark.conf.get("spark.sql.adaptive.enabled"),
              spark.conf.get("spark.sql.shuffle.partitions"))
    got = {r.airport_id: r.pagerank for r in network.route_pagerank(graph_facts(spark)).collect()}
    assert (spark.conf.get("spark.sql.adaptive.enabled"),
            spark.conf.get("spark.sql.shuffle.partitions")) == before
    nodes = sorted({x for e in EDGES for x in e} | {10})
    assert sorted(got) == nodes
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in EDGES:
        m[idx[b], idx[a]] += 1
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(5000):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    for v in nodes:
        assert abs(got[v] - x[idx[v]]) <= 1e-6 * x[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    got = {r.airport_id: (r.component_id, r.component_size)
           for r in network.route_components(graph_facts(spark)).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 7: (1, 5), 5: (5, 2), 6: (5, 2),
                   10: (10, 1)}


def test_hops_with_smallest_predecessor(spark):
    got = {r.airport_id: (r.hops, r.via) for r in
           network.min_hops_from_hub(graph_facts(spark), source=3).collect()}
    assert got == {3: (0, None), 1: (1, 3), 4: (1, 3), 2: (2, 1), 7: (3, 2)}
    default = {r.airport_id: r.hops for r in network.min_hops_from_hub(graph_facts(spark)).collect()}
    assert default[1] == 0
