"""Entry points: one function per analysis, taking a session and a data folder.

A data folder holds the tables as ``<name>.parquet`` datasets (``ontime``,
``l_airport_id``, ``l_unique_carriers``, ``us_states``).  Every function returns
a lazy DataFrame over the whole tables; parameters default to the standard
report (for example all years present, or the four sample decades).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.plans import (
    aircraft, distributions, effects, forecasts, history, menu, models, network, quality, regional,
    schedule, spells, traffic, turnarounds)
from aerolap.session import scratch_path
from aerolap.sources import lookups, maintenance, tables, warehouse


def _in_order(df: DataFrame, *columns: str) -> DataFrame:
    """Report order for small results (one row per year, airport, state or region).

    Each column is ascending with NULLs last, ``"name desc"`` descending, and
    ``"name nulls first"`` ascending with NULLs first (a NULL index ranks best).
    The result is bounded by the number of groups, so it is gathered into one
    partition and sorted there, which avoids the sampling job of a range sort.
    """
    order = []
    for spec in columns:
        name, _, how = spec.partition(" ")
        col = F.col(name)
        order.append(col.desc_nulls_last() if how == "desc"
                     else col.asc_nulls_first() if how == "nulls first" else col.asc_nulls_last())
    return df.repartition(1).sortWithinPartitions(*order)


# ---- the six interactive analyses -------------------------------------------------

def flights_per_year(spark: SparkSession, data_dir: str, start: int | None = None,
                     end: int | None = None) -> DataFrame:
    return _in_order(menu.flights_per_year(tables.ontime(spark, data_dir), start, end), "year")


def departure_status_share(spark: SparkSession, data_dir: str,
                           years: Iterable[int] | None = None) -> DataFrame:
    return _in_order(menu.departure_status_share(tables.ontime(spark, data_dir), years), "year")


def top_cancellation_reason(spark: SparkSession, data_dir: str,
                            years: Iterable[int] | None = None) -> DataFrame:
    return _in_order(menu.top_cancellation_reason(tables.ontime(spark, data_dir), years), "year")


def most_punctual_airports(spark: SparkSession, data_dir: str,
                           years: Iterable[int] = menu.DEFAULT_PUNCTUAL_YEARS,
                           k: int = 3) -> DataFrame:
    return _in_order(menu.most_punctual_airports(tables.ontime(spark, data_dir),
                                                 tables.airports(spark, data_dir), years, k),
                     "year", "rank")


def worst_carriers(spark: SparkSession, data_dir: str, start: int = 1987, end: int = 1999,
                   k: int = 3) -> DataFrame:
    return _in_order(menu.worst_carriers(tables.ontime(spark, data_dir),
                                         tables.carriers(spark, data_dir), start, end, k), "rank")


def airport_inefficiency(spark: SparkSession, data_dir: str,
                         states: Iterable[str] | str = menu.DEFAULT_STATES) -> DataFrame:
    return _in_order(menu.airport_inefficiency(tables.ontime(spark, data_dir),
                                               tables.airports(spark, data_dir), states),
                     "inefficiency_index nulls first", "airport_id")


def airport_pair_inefficiency(spark: SparkSession, data_dir: str,
                              states: Iterable[str] | str = menu.DEFAULT_STATES) -> DataFrame:
    return menu.airport_pair_inefficiency(tables.ontime(spark, data_dir),
                                          tables.airports(spark, data_dir), states)


def airport_inefficiency_by_year(spark: SparkSession, data_dir: str,
                                 states: Iterable[str] | str = menu.DEFAULT_STATES) -> DataFrame:
    return _in_order(menu.airport_inefficiency_by_year(tables.ontime(spark, data_dir),
                                                       tables.airports(spark, data_dir), states),
                     "year", "inefficiency_index nulls first", "airport_id")


# ---- regional comparison ------------------------------------------------------------

def _regional(fn, *order):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _in_order(fn(tables.ontime(spark, data_dir), tables.states(spark, data_dir)), *order)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


_BY_INDEX = "inefficiency_index nulls first"

region_inefficiency = _regional(regional.region_inefficiency, _BY_INDEX, "region")
region_inefficiency_by_state = _regional(regional.region_inefficiency_by_state, _BY_INDEX,
                                         "state")
state_inefficiency = _regional(regional.state_inefficiency, _BY_INDEX, "state")
region_delay_trend = _regional(regional.region_delay_trend, "region", "year")
region_cancellation_trend = _regional(regional.region_cancellation_trend, "year",
                                      "cancellation_rank")
region_capacity_trend = _regional(regional.region_capacity_trend, "region", "year")
region_yearly_inefficiency = _regional(regional.region_yearly_inefficiency, "year",
                                       "overall_rank")
state_yearly_inefficiency = _regional(regional.state_yearly_inefficiency, "year",
                                      "overall_rank")
region_best_worst_share = _regional(regional.region_best_worst_share, "standing",
                                    "years desc", "region")


# ---- data quality -----------------------------------------------------------------

def ontime_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ontime_quality_by_year(tables.ontime(spark, data_dir),
                                          tables.airports(spark, data_dir),
                                          tables.carriers(spark, data_dir))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_airport_codes(tables.ontime(spark, data_dir),
                                         tables.airports(spark, data_dir))


def unknown_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_carrier_codes(tables.ontime(spark, data_dir),
                                         tables.carriers(spark, data_dir))


def airport_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.airport_city_variants(tables.ontime(spark, data_dir))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_flight_keys(tables.ontime(spark, data_dir))


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hub_concentration(tables.ontime(spark, data_dir))


def origin_state_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.origin_state_consistency(tables.ontime(spark, data_dir),
                                            tables.states(spark, data_dir))


def cancellation_codes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancellation_codes_by_year(tables.ontime(spark, data_dir))


def flight_delay_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_delay_bounds(tables.ontime(spark, data_dir))


def state_year_capacity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.state_year_capacity_bounds(tables.ontime(spark, data_dir))


def flight_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_regions(tables.ontime(spark, data_dir), tables.states(spark, data_dir))


def resolve_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.resolve_airport_lookup(tables.airports(spark, data_dir))


def resolve_carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.resolve_carrier_lookup(tables.carriers(spark, data_dir))


# ---- traffic, routes, carriers, time profiles ------------------------------------

def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic(tables.ontime(spark, data_dir))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_delay_stats(tables.ontime(spark, data_dir))


def busiest_routes_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return traffic.busiest_routes_per_year(tables.ontime(spark, data_dir), k)


def carrier_airport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_airport_share(tables.ontime(spark, data_dir))


def airport_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_rank_change(tables.ontime(spark, data_dir))


def carrier_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_yearly_growth(tables.ontime(spark, data_dir))


def carrier_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_active_span(tables.ontime(spark, data_dir),
                                       tables.carriers(spark, data_dir))


def carrier_penalty_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_penalty_by_year(tables.ontime(spark, data_dir))


def monthly_status_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_status_by_carrier(tables.ontime(spark, data_dir))


def weekday_departure_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weekday_departure_status(tables.ontime(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_delay_profile(tables.ontime(spark, data_dir))


def distance_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.distance_band_delay(tables.ontime(spark, data_dir))


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.delay_cause_minutes(tables.ontime(spark, data_dir))


def diversion_rate_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.diversion_rate_by_airport(tables.ontime(spark, data_dir))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.delay_rollup(tables.ontime(spark, data_dir), tables.states(spark, data_dir))


def state_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.state_delay_trend(tables.ontime(spark, data_dir),
                                     tables.states(spark, data_dir))


def route_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_punctuality_trend(tables.ontime(spark, data_dir))


def longest_delays_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return traffic.longest_delays_per_year(tables.ontime(spark, data_dir), k)


# ---- aircraft and distributions ----------------------------------------------------

def distinct_aircraft_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.distinct_aircraft_per_carrier(tables.ontime(spark, data_dir))


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.aircraft_daily_utilization(tables.ontime(spark, data_dir))


def delay_propagation_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.delay_propagation_by_tail(tables.ontime(spark, data_dir))


def rolling_punctuality_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.rolling_punctuality_by_airport(tables.ontime(spark, data_dir))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.airport_delay_percentiles(tables.ontime(spark, data_dir))


def approx_airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_airport_delay_percentiles(tables.ontime(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_distinct_aircraft(tables.ontime(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return distributions.approx_busiest_routes(tables.ontime(spark, data_dir), k)


def sample_flights_by_carrier(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    return distributions.sample_flights_by_carrier(tables.ontime(spark, data_dir), fraction, seed)


# ---- flight times, and runs of days and months ------------------------------------------

def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.aircraft_rotations(tables.flight_times(spark, data_dir))


def missed_connections_by_airport(spark: SparkSession, data_dir: str, shortest: int = 30,
                                  longest: int = 180) -> DataFrame:
    return schedule.missed_connections_by_airport(tables.flight_times(spark, data_dir), shortest, longest)


def carrier_time_lost_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.carrier_time_lost_by_phase(tables.flight_times(spark, data_dir))


def taxi_out_congestion(spark: SparkSession, data_dir: str, free_percent: int = 10) -> DataFrame:
    return schedule.taxi_out_congestion(tables.flight_times(spark, data_dir), free_percent)


def airport_disruption_events(spark: SparkSession, data_dir: str, share: float = 0.25) -> DataFrame:
    return spells.airport_disruption_events(tables.ontime(spark, data_dir), share)


def carrier_route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spells.carrier_route_service_spells(tables.ontime(spark, data_dir))


def one_stop_connections(spark: SparkSession, data_dir: str, shortest: int = 30,
                         longest: int = 180) -> DataFrame:
    return schedule.one_stop_connections(tables.flight_times(spark, data_dir), shortest, longest)


def delay_source_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnarounds.delay_source_airports(tables.flight_times(spark, data_dir))


def airport_gate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnarounds.airport_gate_demand(tables.flight_times(spark, data_dir))


def flight_delay_features(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    return history.flight_delay_features(tables.ontime(spark, data_dir), days)


def rebooking_wait_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rebooking_wait_by_airport(tables.ontime(spark, data_dir))


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.carrier_airport_delay_effects(tables.ontime(spark, data_dir))


def airport_departures_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.airport_departures_forecast(tables.ontime(spark, data_dir))


# ---- jobs that write ----------------------------------------------------------------

def regional_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all regional results under ``target`` (default: a new scratch folder)."""
    target = target or scratch_path(spark, "regional-report")
    return regional.regional_report(tables.ontime(spark, data_dir),
                                    tables.states(spark, data_dir), target)


def check_ontime_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.check_ontime_columns(tables.ontime(spark, data_dir))


def write_ontime_by_year(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """Year-partitioned copy of the facts at ``target`` (default: a new scratch folder)."""
    target = target or scratch_path(spark, "ontime-by-year")
    return maintenance.write_ontime_by_year(tables.ontime(spark, data_dir), target)


def dedup_ontime_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """De-duplicated facts written to ``target`` (default: a new scratch folder)."""
    target = target or scratch_path(spark, "ontime-dedup")
    return maintenance.dedup_ontime_rows(tables.ontime(spark, data_dir), target)


def build_flight_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fact and dimension tables under ``target`` (default: a new scratch folder)."""
    target = target or scratch_path(spark, "warehouse")
    return warehouse.build_flight_warehouse(tables.ontime(spark, data_dir), tables.airports(spark, data_dir),
                                            tables.carriers(spark, data_dir), target)


# ---- route network -----------------------------------------------------------------------

def route_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_pagerank(tables.ontime(spark, data_dir))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_components(tables.ontime(spark, data_dir))


def min_hops_from_hub(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    return network.min_hops_from_hub(tables.ontime(spark, data_dir), source)


# ---- models --------------------------------------------------------------------------------

def cancellation_classifier(spark: SparkSession, data_dir: str, holdout_years: int = 3) -> DataFrame:
    return models.cancellation_classifier(tables.ontime(spark, data_dir), holdout_years)


def departure_delay_regressor(spark: SparkSession, data_dir: str,
                              holdout_years: int = 3) -> DataFrame:
    return models.departure_delay_regressor(tables.ontime(spark, data_dir), holdout_years)


def airport_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return models.airport_profile_clusters(tables.ontime(spark, data_dir), k)
