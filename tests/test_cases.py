"""Hand-computed cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aerolap.functions.expressions import inefficiency_index, min_max_scale
from aerolap.operators.joins import with_region
from aerolap.plans import menu
from aerolap.schema import ONTIME_SCHEMA

STATES = [
    ("CA", "California", 6, "West", True), ("TX", "Texas", 48, "South", True),
    ("DC", "District of Columbia", 11, "South", False), ("AK", "Alaska", 2, None, False),
    ("NY", "New York", 36, "Northeast", True), ("IL", "Illinois", 17, "Midwest", True),
]


def facts(spark, rows):
    """Fact rows from dicts; unspecified columns are NULL."""
    names = ONTIME_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ONTIME_SCHEMA)


def states(spark):
    return spark.createDataFrame(
        STATES, "state_abbr string, state_name string, state_fips bigint, region string, "
                "contiguous boolean")


def test_year_filters(spark):
    df = facts(spark, [{"Year": y} for y in (1990, 1991, 1993)])
    got = {r.year for r in menu.flights_per_year(df, 1993, 1990).collect()}
    assert got == {1990, 1991, 1993}
    assert [r.year for r in menu.departure_status_share(df, [1990, 1990, 1992]).collect()] == [1990]


def test_status_denominator_keeps_null_delays(spark):
    df = facts(spark, [{"Year": 2000, "DepDelay": d} for d in (-5.0, 0.0, 0.0, 12.0, None)])
    r = menu.departure_status_share(df).first()
    assert (r.flights, r.early, r.on_time, r.late) == (5, 1, 2, 1)
    assert (r.pct_early, r.pct_on_time, r.pct_late) == (20.0, 40.0, 20.0)


def test_mode_of_cancellation_codes(spark):
    rows = [{"Year": 2005, "Cancelled": 1.0, "CancellationCode": c}
            for c in ("B", "B", "A", "A", None, None, None)]
    rows.append({"Year": 2005, "Cancelled": 0.0, "CancellationCode": "B"})
    rows.append({"Year": 2006, "Cancelled": 1.0, "CancellationCode": "E"})
    rows.append({"Year": 2007, "Cancelled": 1.0, "CancellationCode": None})
    rows.append({"Year": 2008, "Cancelled": None, "CancellationCode": "A"})
    got = {r.year: r for r in menu.top_cancellation_reason(
        facts(spark, rows), [2005, 2006, 2007, 2008, 1900]).collect()}
    assert (got[2005].status, got[2005].cancellation_code, got[2005].reason,
            got[2005].reason_count) == ("reported", "A", "carrier", 2)
    assert (got[2006].cancellation_code, got[2006].reason) == ("E", "E")
    assert got[2007].status == "reason_not_recorded" and got[2007].reason is None
    assert got[2008].status == "no_cancellations"
    assert got[1900].status == "no_cancellations" and got[1900].reason_count is None


def test_absent_year_gives_no_row(spark):
    df = facts(spark, [{"Year": 2000, "DepDelay": 0.0, "OriginAirportID": 1}])
    airports = spark.createDataFrame([(1, "One")], "Code int, Description string")
    assert menu.flights_per_year(df, 1900, 1900).count() == 0
    assert menu.departure_status_share(df, [1900]).count() == 0
    assert menu.most_punctual_airports(df, airports, [1900]).count() == 0


def test_punctual_is_a_count_with_lookup_rules(spark):
    rows = ([{"Year": 2000, "OriginAirportID": 1, "DepDelay": 0.0 if i < 3 else 5.0}
             for i in range(10)]
            + [{"Year": 2000, "OriginAirportID": 2, "DepDelay": 0.0} for _ in range(2)]
            + [{"Year": 2000, "OriginAirportID": 3, "DepDelay": -1.0} for _ in range(4)])
    airports = spark.createDataFrame([(1, "Y"), (1, "X"), (1, "X"), (3, "Three")],
                                     "Code int, Description string")
    out = menu.most_punctual_airports(facts(spark, rows), airports, [2000], k=3).orderBy("rank")
    got = [(r.rank, r.airport_id, r.airport_name, r.on_time_flights) for r in out.collect()]
    assert got == [(1, 1, "X", 3), (2, 2, None, 2)]


def test_index_values():
    cases = [(0, 0, 0, 0.0), (2, 2, 2, 6.0), (0, 1, 2, 3.816497)]
    for a, b, c, want in cases:
        s, q = a + b + c, a * a + b * b + c * c
        assert round(s + math.sqrt(3 * q - s * s) / 3, 6) == want


def test_index_expression_is_symmetric(spark):
    df = spark.createDataFrame([(0, 1, 2), (2, 1, 0), (1, 2, 0), (2, 2, 2), (0, 0, 0)],
                               "a long, b long, c long")
    vals = [r.i for r in df.select(inefficiency_index("a", "b", "c").alias("i")).collect()]
    assert vals[0] == vals[1] == vals[2]
    assert round(vals[0], 6) == 3.816497 and vals[3] == 6.0 and vals[4] == 0.0


def test_min_max_scale(spark):
    df = spark.createDataFrame([(30.0, 5.0, 15.0), (7.0, 4.0, 4.0)], "x double, lo double, hi double")
    got = [r.s for r in df.select(min_max_scale("x", "lo", "hi", invert=True).alias("s")).collect()]
    assert got == [-1.5, None]


def test_region_labels(spark):
    df = spark.createDataFrame([(6,), (11,), (2,), (None,), (99,)], "OriginStateFips int")
    got = [r.region for r in with_region(df, states(spark)).orderBy(
        F.col("OriginStateFips").asc_nulls_last()).collect()]
    assert got == ["2", "West", "South", "99", None]


def test_carrier_alignment(spark):
    rows = ([{"Year": 1999, "Reporting_Airline": "CC", "DepDelay": 300.0 if i == 0 else -1.0,
              "Cancelled": 1.0 if i == 1 else 0.0} for i in range(10)]
            + [{"Year": 1999, "Reporting_Airline": "BB", "DepDelay": 0.0,
                "Cancelled": 1.0 if i == 0 else 0.0} for i in range(10)]
            + [{"Year": 1987, "Reporting_Airline": "AA", "DepDelay": 5.0 if i < 15 else 0.0,
                "Cancelled": 0.0} for i in range(30)]
            + [{"Year": 2000, "Reporting_Airline": "DD", "Cancelled": 1.0} for _ in range(5)])
    carriers = spark.createDataFrame([("CC", "Cee"), ("AA", "Ay")], "Code string, Description string")
    got = [(r.rank, r.carrier, r.carrier_name, round(r.score, 6))
           for r in menu.worst_carriers(facts(spark, rows), carriers).orderBy("rank").collect()]
    assert got == [(1, "CC", "Cee", 2.1), (2, "BB", None, 2.0), (3, "AA", "Ay", 0.066667)]


def test_rank_gaps_survive_drops(spark):
    rows = [
        {"OriginAirportID": 1, "OriginStateName": "California", "DestAirportID": 2,
         "DepDelay": 10.0, "Cancelled": 0.0},
        {"OriginAirportID": 1, "OriginStateName": "California", "DestAirportID": 2,
         "DepDelay": 20.0, "Cancelled": 0.0},
        {"OriginAirportID": 2, "OriginStateName": "California", "DestAirportID": 1,
         "DepDelay": 5.0, "Cancelled": 0.0},
        {"OriginAirportID": 2, "OriginStateName": "California", "DestAirportID": 1,
         "DepDelay": None, "Cancelled": 1.0},
        {"OriginAirportID": 3, "OriginStateName": "California", "DestAirportID": 1,
         "DepDelay": -5.0, "Cancelled": 0.0},
        {"OriginAirportID": 9, "OriginStateName": "Texas", "DestAirportID": 3,
         "DepDelay": 0.0, "Cancelled": 0.0},
    ]
    airports = spark.createDataFrame([(1, "A1"), (2, "A2"), (3, "A3")], "Code int, Description string")
    out = {r.airport_id: r for r in menu.airport_inefficiency(
        facts(spark, rows), airports, "California").collect()}
    assert set(out) == {1, 2}
    assert (out[1].capacity, out[1].delay_rank, out[1].cancellation_rank,
            out[1].capacity_rank) == (4, 2, 0, 0)
    assert round(out[1].inefficiency_index, 6) == 2.942809
    assert (out[2].capacity, out[2].delay_rank, out[2].cancellation_rank,
            out[2].capacity_rank) == (3, 1, 2, 1)
    assert round(out[2].inefficiency_index, 6) == 4.471405


@pytest.mark.parametrize("fn", [menu.flights_per_year, menu.departure_status_share])
def test_empty_input(spark, fn):
    assert fn(facts(spark, [])).count() == 0
