"""Warehouse, delay effects and forecasts on small tables worked out by hand (made-up flights)."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolap import jobs
from aerolap.plans.effects import carrier_airport_delay_effects
from aerolap.plans.forecasts import airport_departures_forecast
from aerolap.sources.warehouse import BUILD_FLIGHT_WAREHOUSE_SQL, build_flight_warehouse
from tests.conftest import duck_rows
from tests.test_cases import facts


def lookup(spark, rows, code):
    return spark.createDataFrame(rows, f"Code {code}, Description string")


def small_flights(spark):
    def row(day, carrier, tail, origin, dest, city):
        return {"FlightDate": date(2020, 2, day), "Reporting_Airline": carrier, "Tail_Number": tail,
                "OriginAirportID": origin, "DestAirportID": dest, "OriginCityName": city, "DestCityName": "Z"}
    return facts(spark, [
        row(27, "AA", "N1", 1, 2, "B"), row(27, "AA", "N1", 1, 2, "B"), row(27, "aa", "n1", 1, 2, "A"),
        row(27, "AA", None, 1, 3, None), row(27, "AA", None, 1, 4, None), row(27, "AA", None, 1, None, None)
    ] + [{**row(1, "AA", "N1", 2, 1, None), "FlightDate": date(2020, 3, 1), "DestCityName": None}])


def test_warehouse_tables(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    names = lookup(spark, [(1, "One b"), (1, "One a"), (3, None), (9, "Unused")], "int")
    carriers = lookup(spark, [("AA", "Alpha")], "string")
    counts = build_flight_warehouse(small_flights(spark), names, carriers, target)
    assert dict(counts.collect()) == {"fact_flight": 6, "dim_date": 4, "dim_carrier": 2, "dim_aircraft": 2,
                                      "dim_airport": 4}

    def table(name):
        return spark.read.parquet(f"{target}/{name}")

    # Airport 1: once A, once B after the repeated row is gone, so the smaller name.
    assert {tuple(r) for r in table("dim_airport").collect()} == {
        (1, "One a", "A"), (2, None, "Z"), (3, None, "Z"), (4, None, "Z")}
    assert {tuple(r) for r in table("dim_carrier").collect()} == {("AA", "Alpha"), ("aa", None)}
    assert {r.flight_date.day for r in table("dim_date").collect()} == {27, 28, 29, 1}
    assert sorted(os.listdir(target)) == ["dim_aircraft", "dim_airport", "dim_carrier", "dim_date", "fact_flight"]


def test_warehouse_refuses_a_taken_target(spark, tmp_path):
    target = tmp_path / "warehouse"
    (target / "dim_date").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        build_flight_warehouse(small_flights(spark), lookup(spark, [], "int"), lookup(spark, [], "string"), str(target))
    assert os.listdir(target) == ["dim_date"]


def test_warehouse_keys_resolve(spark, odd, tmp_path):
    target = str(tmp_path / "warehouse")
    got = jobs.build_flight_warehouse(spark, odd, target).collect()
    assert {tuple(r) for r in got} == set(duck_rows(odd, BUILD_FLIGHT_WAREHOUSE_SQL)[1])
    fact = spark.read.parquet(f"{target}/fact_flight")
    for key, dim, column in [("flight_date", "date", "flight_date"), ("carrier", "carrier", "carrier"),
                             ("tail_number", "aircraft", "tail_number"),
                             ("origin_airport_id", "airport", "airport_id"),
                             ("dest_airport_id", "airport", "airport_id")]:
        used = fact.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
        assert used.join(spark.read.parquet(f"{target}/dim_{dim}"), column).count() == used.count()


def test_delay_effects_match_plain_least_squares(spark):
    # Two groups: AA and BB meet at airports 1 and 2; CC flies alone from 3 and 4.
    rows = [("AA", 1, 10), ("AA", 1, 14), ("AA", 2, 3), ("BB", 2, 5), ("BB", 2, -4), ("BB", 1, 30),
            ("CC", 3, 7), ("CC", 4, 1), ("CC", 4, 2)]
    df = facts(spark, [{"Reporting_Airline": c, "OriginAirportID": a, "DepDelay": float(d)} for c, a, d in rows]
               + [{"Reporting_Airline": "DD", "OriginAirportID": 1}])
    got = {(r.kind, r.code): r for r in carrier_airport_delay_effects(df).collect()}
    names = [("carrier", c) for c in ("AA", "BB", "CC")] + [("airport", a) for a in "1234"]
    design = np.array([[n in (("carrier", c), ("airport", str(a))) for n in names] for c, a, _ in rows], float)
    # The airports' numbers average 0 over the flights of each group.
    still = np.array([[0, 0, 0, 3, 3, 0, 0], [0, 0, 0, 0, 0, 1, 2]], float)
    delay = np.array([d for *_, d in rows], float)
    normal = np.vstack([design.T @ design, still])
    want = np.linalg.lstsq(normal, np.append(design.T @ delay, [0, 0]), rcond=None)[0]
    want += [0, 0, 0, *[58 / 6] * 2, *[10 / 3] * 2]
    assert set(got) == set(names)
    assert [got[n].adjusted_delay for n in names] == pytest.approx(list(want), abs=1e-9)
    assert (got["airport", "1"].flights, got["airport", "1"].avg_delay) == (3, 18.0)


def test_delay_effects_of_no_flights(spark):
    assert carrier_airport_delay_effects(facts(spark, [])).collect() == []


def test_forecast_of_steady_airports(spark):
    # Airport 1: ten departures each January, two in other months; airport 2 opens in the last year.
    rows = [{"FlightDate": date(year, month, 5), "OriginAirportID": 1}
            for year in (2017, 2018, 2019) for month in range(1, 13) for _ in range(10 if month == 1 else 2)]
    opened = [{"FlightDate": date(2019, 3, 5), "OriginAirportID": 2}] * 3
    got = {(r.airport_id, r.month): r for r in airport_departures_forecast(facts(spark, rows + opened)).collect()}
    assert len(got) == 48
    january = got[1, date(2019, 1, 1)]
    assert (january.held_out, january.forecast, january.actual, january.last_year) == (True, 10.0, 10, 10)
    coming = got[1, date(2020, 1, 1)]
    assert (coming.held_out, coming.actual, coming.last_year) == (False, None, 10) and 9 <= coming.forecast <= 11
    march = got[2, date(2019, 3, 1)]
    assert (march.forecast, march.actual, march.last_year) == (0.0, 3, 0)
    assert got[2, date(2020, 3, 1)].last_year == 3


def test_held_out_forecasts_ignore_held_out_flights(spark, sf01):
    flights = spark.read.parquet(f"{sf01}/ontime.parquet")
    held_out = F.col("held_out")
    every = airport_departures_forecast(flights)
    errors = every.where(held_out).agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))),
                                       F.sum(F.abs(F.col("last_year") - F.col("actual")))).first()
    assert errors[0] < 0.8 * errors[1]
    last = F.col("Year") == 2020
    changed = flights.where(~last).unionByName(flights.where(last & (F.col("OriginAirportID") % 3 == 0)))
    old, new = [{(r.airport_id, r.month): r.forecast for r in df.where(held_out).collect()}
                for df in (every, airport_departures_forecast(changed))]
    assert old == new
