"""Models on made-up flights with a known pattern, scored on held-out years."""

from __future__ import annotations

import collections

import duckdb
import pytest

from aerolap.plans import network
from aerolap.sources import tables
from tests.test_cases import facts


def patterned_flights(spark, years=range(2000, 2008)):
    """Made-up flights: carrier ZZ cancels every other flight; delay grows with the hour."""
    rows = []
    for year in years:
        for i in range(240):
            carrier = ("AA", "BB", "ZZ")[i % 3]
            hour = 6 + i % 12
            rows.append({
                "Year": year, "Month": 1 + i % 12, "DayOfWeek": 1 + i % 7,
                "Reporting_Airline": carrier, "OriginAirportID": 10 + i % 5,
                "DestAirportID": 20 + i % 4, "CRSDepTime": hour * 100 + 5,
                "Distance": 300.0 + 10 * (i % 7),
                "Cancelled": 1.0 if carrier == "ZZ" and i % 2 == 0 else 0.0,
                "DepDelay": float(4 * hour - 20),
            })
    return facts(spark, rows)


def _edges(data_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT OriginAirportID, DestAirportID FROM '{data_dir}/ontime.parquet' "
        "WHERE Cancelled = 0 AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL"
    ).fetchall()


def test_components_and_hops_match_brute_force(spark, sf01):
    flights = tables.ontime(spark, sf01)
    edges = _edges(sf01)
    nodes = {a for e in edges for a in e}
    nodes |= {r[0] for r in duckdb.connect().execute(
        f"SELECT OriginAirportID FROM '{sf01}/ontime.parquet' WHERE Cancelled = 0 "
        "AND OriginAirportID IS NOT NULL UNION SELECT DestAirportID FROM "
        f"'{sf01}/ontime.parquet' WHERE Cancelled = 0 AND DestAirportID IS NOT NULL").fetchall()}
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.airport_id: (r.component_id, r.component_size)
           for r in network.route_components(flights).collect()}
    assert got == want

    source = min(nodes)
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    hops, via, frontier = {source: 0}, {source: None}, [source]
    while frontier:
        nxt = {}
        for p in sorted(frontier):
            for b in out[p]:
                if b not in hops and (b not in nxt or p < nxt[b]):
                    nxt[b] = p
        for b, p in nxt.items():
            hops[b], via[b] = hops[p] + 1, p
        frontier = list(nxt)
    got = {r.airport_id: (r.hops, r.via)
           for r in network.min_hops_from_hub(flights, source).collect()}
    assert got == {v: (hops[v], via[v]) for v in hops}
