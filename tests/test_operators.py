"""Each reusable operator on small tables built here (rows made up for the tests)."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from aerolap.functions.expressions import (
    cancellation_reason, delay_points, penalty_score, percentage)
from aerolap.operators import filters, joins, keys, ranking
from aerolap.plans import history
from aerolap.sources import tables
from tests.test_cases import facts, states


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def sample(spark):
    return facts(spark, [
        {"Year": 2000, "Reporting_Airline": "AA", "OriginAirportID": 1, "DestAirportID": 2,
         "DepDelay": -3.0, "Cancelled": 0.0, "OriginStateName": "California"},
        {"Year": 2000, "Reporting_Airline": "AA", "OriginAirportID": 1, "DestAirportID": 2,
         "DepDelay": 0.0, "Cancelled": 0.0, "OriginStateName": "Alaska"},
        {"Year": 2001, "Reporting_Airline": "BB", "OriginAirportID": 2, "DestAirportID": 1,
         "DepDelay": 20.0, "Cancelled": 1.0, "CancellationCode": "B", "OriginStateName": "Texas"},
        {"Year": 2001, "Reporting_Airline": "BB", "OriginAirportID": 2, "DestAirportID": 3,
         "DepDelay": None, "Cancelled": None, "CancellationCode": "C", "OriginStateName": None},
    ])


def test_filters(spark):
    df = sample(spark)
    assert filters.filter_year_range(df, 2001, 2000).count() == 4
    assert filters.filter_years(df, 2001).count() == 2
    assert [filters.filter_departure_status(df, s).count() for s in filters.STATUSES] == [1, 1, 1]
    assert filters.filter_cancelled(df, True).count() == 1
    assert filters.filter_cancelled(df, False).count() == 2
    assert filters.filter_reason_recorded(df).count() == 2
    assert filters.filter_origin_states(df, " Texas, California").count() == 2
    assert filters.filter_continental(df, states(spark)).count() == 2
    assert filters.project_columns(df, {"y": "Year", "late": F.col("DepDelay") > 0}).columns == [
        "y", "late"]


def test_joins(spark):
    df = sample(spark)
    # Airport 1 has no operated arrival and airport 2 no operated departure.
    assert joins.airport_traffic(df).count() == 0
    airports = spark.createDataFrame([(1, "B"), (1, "A")], "Code int, Description string")
    named = joins.lookup_description(df.select("OriginAirportID").distinct(), airports,
                                     "OriginAirportID", "name")
    assert rows(named, "OriginAirportID", "name") == [(1, "A"), (2, None)]
    inner = joins.join_airport_names(
        df.select(F.col("OriginAirportID").alias("airport_id")).distinct(), airports)
    assert rows(inner, "airport_id", "airport_name") == [(1, "A")]
    totals = spark.createDataFrame([("AA", 3), ("BB", 2)], "carrier string, flights long")
    delayed = spark.createDataFrame([("AA", 1)], "carrier string, delayed long")
    cancelled = spark.createDataFrame([("BB", 2)], "carrier string, cancelled long")
    aligned = joins.align_carrier_counts(totals, delayed, cancelled)
    assert rows(aligned, "carrier", "flights", "delayed", "cancelled") == [
        ("AA", 3, 1, 0), ("BB", 2, 0, 2)]
    m = joins.join_metrics([totals, delayed], "carrier")
    assert rows(m, "carrier", "delayed") == [("AA", 1)]
    yearly = joins.join_yearly_metrics(
        [spark.createDataFrame([("W", 2000, 1.0)], "region string, year int, a double"),
         spark.createDataFrame([("W", 2000, 2.0)], "region string, year int, b double")], "region")
    assert rows(yearly, "region", "year", "a", "b") == [("W", 2000, 1.0, 2.0)]
    bounded = joins.attach_bounds(totals, {"most": F.max("flights")})
    assert rows(bounded, "carrier", "most") == [("AA", 3), ("BB", 3)]
    expanded = joins.expand_region_to_states(
        spark.createDataFrame([("South", 1.5)], "region string, idx double"), states(spark))
    assert rows(expanded, "state", "idx") == [("TX", 1.5)]
    labelled = joins.region_of(spark.createDataFrame([(48,), (2,)], "OriginStateFips int"),
                               states(spark))
    assert rows(labelled, "OriginStateFips", "region") == [(2, "2"), (48, "South")]


def test_airport_traffic_needs_both_directions(spark):
    df = facts(spark, [
        {"OriginAirportID": 1, "DestAirportID": 2, "Cancelled": 0.0},
        {"OriginAirportID": 2, "DestAirportID": 1, "Cancelled": 0.0},
        {"OriginAirportID": 2, "DestAirportID": 3, "Cancelled": 0.0},
        {"OriginAirportID": 3, "DestAirportID": 1, "Cancelled": 1.0},
        {"OriginAirportID": None, "DestAirportID": 1, "Cancelled": 0.0},
    ])
    assert rows(joins.airport_traffic(df), "airport_id", "departures", "arrivals",
                "total_flights") == [(1, 1, 2, 3), (2, 2, 1, 3)]


def test_rankings(spark):
    df = spark.createDataFrame([(2000, "a", 3.0), (2000, "b", 1.0), (2001, "a", None),
                                (2001, "b", 2.0)], "year int, k string, v double")
    pos = ranking.global_position(df, [ranking.asc_first("v"), ranking.asc_last("k")], "p")
    assert rows(pos, "year", "k", "p") == [(2000, "a", 3), (2000, "b", 1), (2001, "a", 0),
                                           (2001, "b", 2)]
    per_year = ranking.rank_within_year(df, [F.col("v").desc_nulls_last()], "r")
    assert rows(per_year, "year", "k", "r") == [(2000, "a", 1), (2000, "b", 2), (2001, "a", 2),
                                                (2001, "b", 1)]
    means = ranking.series_mean(df, "k", "v")
    assert rows(means, "k", "year", "series_mean") == [("a", 2000, 3.0), ("a", 2001, 3.0),
                                                       ("b", 2000, 1.5), ("b", 2001, 1.5)]
    top = ranking.top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 2, "rank")
    assert rows(top, "rank", "v") == [(1, 3.0), (2, 2.0)]
    per = ranking.top_k_per_group(df, ["year"], [F.col("v").asc_nulls_last()], 1)
    assert rows(per, "year", "k") == [(2000, "b"), (2001, "b")]
    assert [r.k for r in ranking.sort_rows(df, [F.col("k").desc(), F.col("year")]).collect()] == [
        "b", "b", "a", "a"]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, 4, "A", 0, 0), (0, 0, "Z", 15, 1), (3, 3, None, 16, 2)],
                               "part long, total long, code string, delayed long, cancelled long")
    out = df.select(percentage("part", "total").alias("pct"),
                    cancellation_reason("code").alias("reason"),
                    delay_points("delayed").alias("points"),
                    penalty_score(F.lit(10), "delayed", "cancelled").alias("score")).collect()
    assert [r.pct for r in out] == [25.0, None, 100.0]
    assert [r.reason for r in out] == ["carrier", "Z", None]
    assert [r.points for r in out] == [0, 2, 2]
    assert [r.score for r in out] == [0.0, 2.2, 4.2]


def test_parquet_round_trip(spark, tmp_path, sf001):
    df = tables.ontime(spark, sf001)
    tables.write_parquet(df, str(tmp_path / "x"))
    back = tables.read_parquet(spark, str(tmp_path / "x"))
    assert back.schema == df.schema and back.count() == df.count()


def test_repeated_keys_and_copies(spark):
    from aerolap.operators import keys
    base = {"FlightDate": None, "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": 1,
            "OriginAirportID": 5}
    df = facts(spark, [dict(base, DepDelay=1.0), dict(base, DepDelay=1.0),
                       dict(base, DepDelay=2.0), dict(base, Reporting_Airline="BB")])
    copies = rows(keys.row_copies(df.where("Reporting_Airline = 'AA'")), "DepDelay", "_copies")
    assert copies == [(1.0, 2), (2.0, 1)]
    from aerolap.sources.maintenance import dedup_rows
    assert dedup_rows(df).count() == 3
    assert dedup_rows(df.drop("FlightDate")).count() == 3


def test_only_possible_copies_are_shuffled_in_full(spark, monkeypatch):
    rows = facts(spark, [{"Year": 2000, "DepDelay": d, "ArrDelay": a}
                         for d, a in ((None, 1.0), (1.0, None), (0.0, 2.0), (-0.0, 2.0), (3.0, 3.0), (3.0, 3.0))])
    assert keys.distinct_rows(rows).count() == 4
    assert sorted(r._copies for r in keys.row_copies(rows, ["Year"]).collect()) == [1, 1, 2, 2]
    plan = keys.distinct_rows(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Union" in plan
    # With too many repeated rows for a broadcast, all rows are compared in full.
    monkeypatch.setattr(keys, "MOST_HASHES", 0)
    assert keys.distinct_rows(rows).count() == 4


def test_rows_held_elsewhere_are_left_out_without_moving_the_others(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, "a"), (3, "b")], "k int, v string")
    known = spark.createDataFrame([(2, "a"), (2, "a"), (None, "a"), (3, None), (4, "c")], "k int, v string")
    for most in (keys.MOST_HASHES, 0):
        monkeypatch.setattr(keys, "MOST_HASHES", most)
        new = keys.distinct_rows(rows, known)
        assert sorted(map(tuple, new.collect())) == [(1, None), (3, "b")]
        plan = new._jdf.queryExecution().optimizedPlan().toString()
        assert ("LeftAnti" in plan) == (most > 0)  # rows without a copy are written where they are


def test_copies_are_looked_for_in_the_wanted_columns_first(spark, tmp_path, monkeypatch):
    rows = [(1, None, "x"), (1, None, "x"), (1, None, None), (2, 5, "x"), (2, 5, "x"), (None, 5, "x"), (3, 5, "x")]
    spark.createDataFrame(rows, "k int, v int, rest string").write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    known = spark.createDataFrame([(2, 5, "x"), (3, 5, None), (None, 5, None)], table.schema)
    for most in (keys.MOST_HASHES, 0):
        monkeypatch.setattr(keys, "MOST_HASHES", most)
        found = keys.distinct_rows(table, wanted=["v", "k"])
        # Rows that differ only elsewhere are no copies.
        assert sorted(map(str, map(tuple, found.collect()))) == [
            "(5, 2)", "(5, 3)", "(5, None)", "(None, 1)", "(None, 1)"]
        new = keys.distinct_rows(table, known, wanted=["k"])
        assert sorted(map(str, map(tuple, new.collect()))) == ["(1,)", "(1,)", "(3,)", "(None,)"]
        scans = re.findall("ReadSchema: (.*)", keys.distinct_rows(
            table, wanted=["v", "k"])._jdf.queryExecution().executedPlan().toString())
        assert sum("rest" in scan for scan in scans) == 1  # the whole row is read only to compare possible copies


def test_features_read_whole_rows_once(spark, tmp_path, monkeypatch):
    """Each other look at the flights needs just the columns that the features come from."""
    flight = {"FlightDate": date(2020, 1, 3), "OriginAirportID": 1, "DestAirportID": 2, "Reporting_Airline": "AA"}
    facts(spark, [flight, flight, {**flight, "Quarter": 1}]).write.parquet(str(tmp_path / "flights"))
    plans, keep = [], history.stored

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, label)

    monkeypatch.setattr(history, "stored", stored)
    monkeypatch.setattr(keys, "stored", stored)
    assert history.flight_delay_features(spark.read.parquet(str(tmp_path / "flights"))).count() == 2
    assert sum("Quarter" in scan for scan in re.findall("ReadSchema: (.*)", "\n".join(plans))) == 1
