"""Flight times, disruptions and service spells on small tables worked out by hand (made-up flights)."""

from __future__ import annotations

from datetime import date

from aerolap.plans import history, menu, schedule, spells, turnarounds
from tests.test_cases import facts

COLUMNS = {
    "FlightDate": "date", "Reporting_Airline": "string", "Tail_Number": "string",
    "Flight_Number_Reporting_Airline": "bigint", "OriginAirportID": "bigint", "DestAirportID": "bigint",
    "CRSDepTime": "int", "CRSArrTime": "int", "DepDelay": "double", "ArrDelay": "double",
    "TaxiOut": "double", "AirTime": "double", "TaxiIn": "double", "Cancelled": "double", "Distance": "double",
    "CRSElapsedTime": "double"}
DAY = date(2020, 1, 31)


def flights(spark, *rows):
    """One row per (origin, dest, departure, arrival, other columns)."""
    full = [{"FlightDate": DAY, "Reporting_Airline": "AA", "Tail_Number": "N1",
             "Flight_Number_Reporting_Airline": 1, "DepDelay": 0.0, "ArrDelay": 0.0, "Cancelled": 0.0,
             "Distance": 100.0, "OriginAirportID": o, "DestAirportID": d, "CRSDepTime": t, "CRSArrTime": a,
             **more} for o, d, t, a, more in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in full],
                                 ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def test_rotations_break_where_a_leg_is_missing(spark):
    rows = flights(
        spark, (1, 2, 600, 700, {"DepDelay": 5.0}), (1, 2, 600, 700, {"DepDelay": 5.0}),
        (2, 3, 800, 900, {"ArrDelay": 7.0}), (4, 1, 1200, 1300, {"DepDelay": None}),
        (1, 9, 1400, 1500, {"Cancelled": 1.0}), (1, 4, 1600, 1700, {"ArrDelay": None}),
        (4, 1, 500, 600, {"Tail_Number": None}), (4, 1, 500, 600, {"Tail_Number": "n1"}))
    got = {(r.tail_number, r.rotation): (r.legs, r.route, r.start_delay, r.end_delay, r.distance)
           for r in schedule.aircraft_rotations(rows).collect()}
    assert got == {("N1", 1): (2, [1, 2, 3], 5.0, 7.0, 200.0), ("N1", 2): (2, [4, 1, 4], None, None, 200.0),
                   ("n1", 1): (1, [4, 1], 0.0, 0.0, 100.0)}


def test_rotations_use_one_shuffle(spark):
    df = schedule.aircraft_rotations(flights(spark, (1, 2, 600, 700, {})))
    df.collect()
    assert df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1


def test_connections_across_midnight(spark):
    tomorrow = date(2020, 2, 1)
    rows = flights(
        spark, (1, 5, 2200, 2330, {"ArrDelay": 20.0}),          # lands 23:30
        (5, 2, 2400, 2450, {}),                                  # 30 minutes later: made (23:50 < 24:00)
        (5, 2, 2359, 2450, {}),                                  # 29 minutes: too short
        (5, 3, 230, 400, {"FlightDate": tomorrow}),              # 180 minutes later: made
        (5, 3, 231, 400, {"FlightDate": tomorrow}),              # 181 minutes: too long
        (5, 1, 100, 200, {"FlightDate": tomorrow}),              # back to where it came from
        (5, 4, 100, 200, {"FlightDate": tomorrow, "Cancelled": 1.0, "DepDelay": None}),
        (5, 4, 100, 200, {"FlightDate": tomorrow, "Reporting_Airline": "BB"}),
        (6, 5, 2300, 30, {"ArrDelay": 31.0}),                    # lands 00:30 on the next day
        (5, 7, 100, 200, {"FlightDate": tomorrow}),              # 01:00 for the first; missed by the second
        (5, 7, 100, 200, {"FlightDate": tomorrow}))              # a repeated row
    got = [tuple(r) for r in schedule.missed_connections_by_airport(rows).collect() if r.airport_id == 5]
    # First arrival: 24:00, 02:30, cancelled 01:00, 01:00.  Second: 01:00 to 1, 4 and 7, 02:30 and 02:31.
    assert got == [(5, 9, 2, 2, 100.0 * 4 / 9)]


def test_time_lost_against_the_route_median(spark):
    times = [("AA", 10.0, 60.0, 4.0), ("AA", 12.0, 60.0, 4.0), ("BB", 20.0, 61.0, 4.0), ("BB", 40.0, 63.0, 8.0)]
    rows = flights(spark, *[(1, 2, 600, 700, {"Reporting_Airline": c, "TaxiOut": o, "AirTime": a, "TaxiIn": i})
                            for c, o, a, i in times],
                   (1, 2, 600, 700, {"TaxiOut": 99.0}), (2, 1, 600, 700, {"TaxiOut": 5.0, "AirTime": 9.0, "TaxiIn": 1.0}))
    got = {r.carrier: tuple(r)[1:] for r in schedule.carrier_time_lost_by_phase(rows).collect()}
    # Medians of the route: 16, 60.5 and 4.
    assert got == {"AA": (3, -10 / 3, -1 / 3, 0.0), "BB": (2, 14.0, 1.5, 2.0)}


def test_congestion_against_free_flow(spark):
    rows = flights(spark, *[(1, 2, 800, 900, {"TaxiOut": float(v)}) for v in range(5, 15)],
                   *[(1, 2, 2400, 100, {"TaxiOut": float(v)}) for v in range(25, 35)],
                   (1, 2, 800, 900, {"TaxiOut": None}))
    got = {r.hour: tuple(r)[2:] for r in schedule.taxi_out_congestion(rows).collect()}
    # Two of the twenty departures taxi at most 6 minutes.
    assert got == {8: (10, 9.5, 6.0, 36.0), 0: (10, 29.5, 6.0, 235.0)}


def test_disruption_events(spark):
    def day(d, cancelled, flown, code=None, airport=1):
        made = [{"FlightDate": d, "OriginAirportID": airport, "Cancelled": 1.0, "CancellationCode": code,
                 "Flight_Number_Reporting_Airline": n} for n in range(cancelled)]
        return made + [{"FlightDate": d, "OriginAirportID": airport, "Cancelled": 0.0, "CancellationCode": "C",
                        "Flight_Number_Reporting_Airline": n} for n in range(flown)]

    rows = (day(date(2019, 12, 31), 1, 3, "B") + day(date(2020, 1, 1), 1, 1, "A") + day(date(2020, 1, 2), 1, 4, "A")
            + day(date(2020, 1, 3), 2, 0) + day(date(2020, 1, 5), 1, 0, "D") + day(date(2020, 1, 1), 0, 2, airport=2))
    rows.append(rows[0])
    rows.append({"FlightDate": date(2020, 1, 3), "OriginAirportID": 1, "Cancelled": None})
    got = sorted(tuple(r) for r in spells.airport_disruption_events(facts(spark, rows)).collect())
    assert got == [(1, date(2019, 12, 31), date(2020, 1, 1), 2, 6, 2, "A"),
                   (1, date(2020, 1, 3), date(2020, 1, 3), 1, 2, 2, None),
                   (1, date(2020, 1, 5), date(2020, 1, 5), 1, 1, 1, "D")]


def test_service_spells(spark):
    served = [date(2019, 11, 30), date(2019, 12, 1), date(2019, 12, 1), date(2020, 1, 31), date(2020, 4, 1)]
    rows = [{"FlightDate": d, "Reporting_Airline": "AA", "OriginAirportID": 1, "DestAirportID": 2,
             "Cancelled": 0.0} for d in served]
    rows.append({**rows[0], "FlightDate": date(2020, 2, 1), "Cancelled": 1.0})
    got = sorted(tuple(r)[3:] for r in spells.carrier_route_service_spells(facts(spark, rows)).collect())
    assert got == [(date(2019, 11, 1), date(2020, 1, 1), 3, 4, None), (date(2020, 4, 1), date(2020, 4, 1), 1, 1, 2)]


def test_pair_index(spark):
    def legs(o, d, delays, cancelled=0, dest="Texas"):
        row = {"OriginAirportID": o, "DestAirportID": d, "OriginStateName": "Texas", "DestStateName": dest}
        return [{**row, "DepDelay": x, "Cancelled": 0.0} for x in delays] + [{**row, "Cancelled": 1.0}] * cancelled

    rows = (legs(1, 2, [5.0, 7.0], 2) + legs(2, 1, [1.0]) + legs(1, 1, [], 1) + legs(1, 3, [0.0])
            + legs(2, 3, [9.0], dest="Ohio"))
    names = spark.createDataFrame([(1, "One"), (2, "Two"), (2, "B")], "Code int, Description string")
    got = {(r.origin_airport_id, r.dest_airport_id): tuple(r)[2:10] for r in
           menu.airport_pair_inefficiency(facts(spark, rows), names, " Texas ").collect()}
    # The cancelled route 1-1 has the first delay rank; 1-3 keeps its ranks but has no name.
    assert got == {(1, 2): ("One", "B", 6.0, 0.5, 2, 3, 2, 0), (2, 1): ("B", "One", 1.0, 0.0, 1, 2, 1, 2)}


def test_fastest_stop_between_unlinked_airports(spark):
    def leg(o, d, leaves, lands, minutes, **more):
        return o, d, leaves, lands, {"CRSElapsedTime": float(minutes), **more}

    rows = flights(
        spark, leg(1, 5, 600, 700, 60), leg(5, 2, 730, 830, 60), leg(5, 2, 730, 830, 60),   # repeated row
        leg(5, 2, 1000, 1100, 60, Cancelled=1.0), leg(5, 2, 729, 830, 61),                  # 29 minutes: too short
        leg(1, 4, 600, 700, 50), leg(4, 2, 740, 830, 60), leg(5, 1, 800, 900, 60),
        leg(5, 3, 800, 900, 60), leg(1, 3, 100, 200, 60),                                   # 1 to 3 has a nonstop flight
        leg(5, 6, 800, 900, 60, Reporting_Airline="BB"), leg(5, 5, 800, 830, 30))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in schedule.one_stop_connections(rows).collect()}
    # 60 + 30 + 60 over airport 5 and 50 + 40 + 60 over airport 4 are equally fast.
    assert got == {(1, 2): (3, 2, 4, 150.0)}


def test_late_runs_are_charged_to_their_first_airport(spark):
    rows = flights(
        spark, (1, 2, 600, 700, {"DepDelay": 20.0}), (2, 1, 800, 900, {"DepDelay": 15.0}),
        (1, 3, 1000, 1100, {"DepDelay": 40.0}), (1, 3, 1000, 1100, {"DepDelay": 40.0}),
        (3, 2, 1200, 1300, {"DepDelay": 14.0}), (2, 3, 1400, 1500, {"DepDelay": 30.0}),
        (7, 2, 1600, 1700, {"DepDelay": 50.0}),                 # a leg is missing before: a new rotation
        (2, 7, 1800, 1900, {"DepDelay": None}), (7, 2, 2000, 2100, {"DepDelay": 16.0}))
    got = {r.airport_id: tuple(r)[1:] for r in turnarounds.delay_source_airports(rows).collect()}
    assert got == {1: (1, 20.0, 2, 55.0, 1), 2: (1, 30.0, 0, 0.0, 0), 7: (2, 66.0, 0, 0.0, 0)}


def test_gate_demand_over_midnight(spark):
    tomorrow, later = date(2020, 2, 1), date(2020, 2, 3)
    rows = flights(
        spark, (1, 5, 600, 700, {}), (5, 1, 800, 900, {}),                                  # stays 7:00 to 8:00
        (2, 5, 700, 800, {"Tail_Number": "N2"}),                                            # comes as N1 leaves
        (5, 2, 2400, 100, {"Tail_Number": "N2"}),                                           # leaves at midnight
        (3, 5, 2200, 2300, {"Tail_Number": "N3"}), (5, 3, 100, 200, {"Tail_Number": "N3", "FlightDate": later}),
        (4, 5, 600, 700, {"Tail_Number": "N4"}), (6, 4, 900, 1000, {"Tail_Number": "N4"}))  # leaves from elsewhere
    got = {(r.airport_id, r.date): tuple(r)[2:] for r in turnarounds.airport_gate_demand(rows).collect()}
    assert got == {(5, DAY): (3, 2, 1380), (5, tomorrow): (1, 1, 0), (5, date(2020, 2, 2)): (1, 1, 0),
                   (5, later): (1, 1, 0)}


def test_features_do_not_look_ahead(spark):
    def flight(day, delay, origin=1, dest=2, carrier="AA", cancelled=0.0):
        return {"FlightDate": day, "DepDelay": delay, "OriginAirportID": origin, "DestAirportID": dest,
                "Reporting_Airline": carrier, "Cancelled": cancelled}

    rows = [flight(date(2020, 1, 2), 90.0), flight(date(2020, 1, 3), 10.0), flight(date(2020, 1, 3), 10.0),
            flight(date(2020, 1, 30), None, dest=3, cancelled=1.0), flight(date(2020, 1, 30), 20.0, carrier="BB"),
            flight(DAY, 99.0), flight(DAY, 98.0)]
    got = [tuple(r)[6:] for r in history.flight_delay_features(facts(spark, rows)).collect() if r.dep_delay == 99.0]
    # 2 January is 29 days back; the repeated row of 3 January counts once.
    assert got == [(2, 15.0, 2, 15.0, 1, 10.0, 1 / 3, 99.0, 0.0)]


def test_waits_after_cancellations(spark):
    def flight(day, time, cancelled, dest=2, **more):
        return {"FlightDate": date(2020, 1, day), "CRSDepTime": time, "Cancelled": cancelled,
                "OriginAirportID": 1, "DestAirportID": dest, **more}

    rows = [flight(1, 2300, 1.0), flight(1, 2300, 0.0),                     # leaves in the same minute: not later
            flight(1, 2330, None), flight(1, 2400, 0.0, Reporting_Airline="BB"),
            flight(2, 100, 1.0), flight(2, 100, 1.0), flight(4, 100, 0.0),  # repeated row; 2880 minutes
            flight(4, 200, 1.0), flight(5, 100, 0.0, dest=3)]
    got = [tuple(r) for r in history.rebooking_wait_by_airport(facts(spark, rows)).collect()]
    assert got == [(1, 3, 1, 1, 1470.0, 2880)]
