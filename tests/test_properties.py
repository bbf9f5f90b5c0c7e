"""Laws the results must satisfy, report order, and independence from input order."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolap import jobs
from aerolap.functions.expressions import inefficiency_index
from aerolap.plans import menu, quality
from aerolap.sources import tables


def test_status_law(spark, odd):
    flights = tables.ontime(spark, odd)
    nulls = dict(flights.where(F.col("DepDelay").isNull()).groupBy("Year").count().collect())
    for r in menu.departure_status_share(flights).collect():
        assert r.early + r.on_time + r.late + nulls.get(r.year, 0) == r.flights


def test_counting_laws(spark, odd):
    flights = tables.ontime(spark, odd)
    n = flights.count()
    assert sum(r.flights for r in menu.flights_per_year(flights).collect()) == n
    assert quality.flight_regions(flights, tables.states(spark, odd)).count() == n
    assert sum(r.rows for r in quality.ontime_quality_by_year(
        flights, tables.airports(spark, odd), tables.carriers(spark, odd)).collect()) == n
    for r in quality.cancellation_codes_by_year(flights).collect():
        assert r.code_a + r.code_b + r.code_c + r.code_d + r.other_code + r.no_code == r.cancelled


def test_report_order(spark, sf01):
    years = [r.year for r in jobs.flights_per_year(spark, sf01).collect()]
    assert years == sorted(years)
    ranks = [(r.year, r.overall_rank) for r in jobs.region_yearly_inefficiency(spark, sf01).collect()]
    assert ranks == sorted(ranks)
    idx = [r.inefficiency_index for r in jobs.airport_inefficiency(spark, sf01).collect()]
    assert idx == sorted(idx)
    assert [r.rank for r in jobs.worst_carriers(spark, sf01).collect()] == [1, 2, 3]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 500), st.integers(0, 500)),
                min_size=1, max_size=8))
def test_index_is_symmetric_and_exact(spark, triples):
    perms = [p for t in triples for p in itertools.permutations(t)]
    df = spark.createDataFrame(perms, "a long, b long, c long")
    vals = [r.i for r in df.select(inefficiency_index("a", "b", "c").alias("i")).collect()]
    for k, t in enumerate(triples):
        block = vals[6 * k: 6 * k + 6]
        assert len(set(block)) == 1
        s, q = sum(t), sum(x * x for x in t)
        assert abs(block[0] - (s + (3 * q - s * s) ** 0.5 / 3)) < 1e-9
