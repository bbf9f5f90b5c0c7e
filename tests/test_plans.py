"""Plan shape (pushdown, pruning, no Python in the plan) and invariance to execution settings."""

from __future__ import annotations

import contextlib

import pytest

from aerolap import jobs
from tests.conftest import normalize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

PLAIN_JOBS = [
    jobs.flights_per_year, jobs.departure_status_share, jobs.top_cancellation_reason,
    jobs.most_punctual_airports, jobs.worst_carriers, jobs.airport_inefficiency,
    jobs.region_inefficiency, jobs.region_inefficiency_by_state, jobs.state_inefficiency,
    jobs.region_delay_trend, jobs.region_cancellation_trend, jobs.region_capacity_trend,
    jobs.region_yearly_inefficiency, jobs.region_best_worst_share, jobs.ontime_quality_by_year,
    jobs.state_yearly_inefficiency, jobs.airport_inefficiency_by_year, jobs.route_punctuality_trend,
    jobs.unknown_airport_codes, jobs.duplicate_flight_keys, jobs.hub_concentration,
    jobs.flight_regions, jobs.route_delay_stats, jobs.carrier_airport_share,
    jobs.airport_rank_change, jobs.delay_rollup, jobs.longest_delays_per_year,
    jobs.delay_propagation_by_tail, jobs.rolling_punctuality_by_airport,
    jobs.airport_delay_percentiles, jobs.approx_airport_delay_percentiles,
    jobs.approx_distinct_aircraft,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_year_range_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.flights_per_year(spark, sf001, 1990, 1992))
    assert "GreaterThanOrEqual(Year,1990)" in text and "LessThanOrEqual(Year,1992)" in text
    assert "ReadSchema: struct<Year:int>" in text


def test_state_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.airport_inefficiency(spark, sf001, ["Texas", " California "]))
    assert "In(OriginStateName, [California,Texas])" in text
    scan = text[text.index("ReadSchema"):].split("\n")[0]
    assert "Tail_Number" not in scan and "Distance" not in scan


def test_lookups_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.most_punctual_airports(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(jobs.flight_regions(spark, sf001))


@contextlib.contextmanager
def settings(spark, **conf):
    keys = {k.replace("__", "."): v for k, v in conf.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


INVARIANT_JOBS = [jobs.most_punctual_airports, jobs.worst_carriers, jobs.airport_inefficiency,
                  jobs.region_yearly_inefficiency, jobs.state_inefficiency,
                  jobs.carrier_penalty_by_year, jobs.hub_concentration]


@pytest.mark.parametrize("job", INVARIANT_JOBS, ids=[j.__name__ for j in INVARIANT_JOBS])
def test_results_do_not_depend_on_settings(spark, odd, job):
    base = normalize(job(spark, odd).collect())
    variants = [
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7",
         "spark.sql.autoBroadcastJoinThreshold": "-1"},
        {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "3"},
        {"spark.sql.files.maxPartitionBytes": "65536"},
    ]
    for conf in variants:
        with settings(spark, **{k.replace(".", "__"): v for k, v in conf.items()}):
            assert normalize(job(spark, odd).collect()) == base, conf
