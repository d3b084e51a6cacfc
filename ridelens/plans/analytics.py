"""Trip analytics jobs over the trip and zone tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as an
from ..operators import estimates, fleet, forecast
from ..operators.enrich import kept_trips
from ..session import ensure_utc, new_run_dir
from ..sources.tables import read_trips, read_zones
from .sql_common import (
    CARRIER_SQL,
    ENRICHED_SQL,
    KEPT_SQL,
    PICKUP_HOUR_SQL,
    REVENUE_DEC_SQL,
    WAIT_SECONDS_SQL,
)


def _trips(spark, data_dir):
    ensure_utc(spark)
    return read_trips(spark, data_dir)


def _kept(spark, data_dir):
    ensure_utc(spark)
    return kept_trips(read_trips(spark, data_dir), read_zones(spark, data_dir))


def carrier_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean wait and mean distance per carrier and pickup hour."""
    return an.carrier_hourly_profile(_trips(spark, data_dir))


CARRIER_HOURLY_PROFILE_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, {PICKUP_HOUR_SQL} AS hour_in_day, COUNT(*) AS trips,
       CAST(SUM({REVENUE_DEC_SQL}) AS DOUBLE) AS total_revenue,
       AVG({WAIT_SECONDS_SQL}) AS avg_wait_seconds, AVG(trip_miles) AS avg_trip_miles
FROM trip_records
WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def daily_carrier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue, tips and driver pay per carrier (UTC pickup date)."""
    return an.daily_carrier_revenue(_trips(spark, data_dir))


DAILY_CARRIER_REVENUE_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date,
       COUNT(*) AS trips, COUNT({REVENUE_DEC_SQL}) AS revenue_trips,
       CAST(SUM({REVENUE_DEC_SQL}) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(tips AS DECIMAL(18,2))) AS DOUBLE) AS total_tips,
       CAST(SUM(CAST(driver_pay AS DECIMAL(18,2))) AS DOUBLE) AS total_driver_pay
FROM trip_records
WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def monthly_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean trip time per carrier and pickup month."""
    return an.monthly_carrier_trend(_trips(spark, data_dir))


MONTHLY_CARRIER_TREND_SQL = f"""
SELECT {CARRIER_SQL} AS carrier,
       CAST(date_trunc('month', pickup_datetime AT TIME ZONE 'UTC') AS DATE) AS pickup_month,
       COUNT(*) AS trips, CAST(SUM({REVENUE_DEC_SQL}) AS DOUBLE) AS total_revenue,
       AVG(trip_time) / 60.0 AS avg_trip_time_min
FROM trip_records
WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per mile and per minute per carrier and pickup hour."""
    return an.fare_per_mile_by_hour(_trips(spark, data_dir))


FARE_PER_MILE_BY_HOUR_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, {PICKUP_HOUR_SQL} AS hour_in_day, COUNT(*) AS trips,
       CAST(SUM(CAST(base_passenger_fare AS DECIMAL(18,2))) AS DOUBLE) / SUM(trip_miles) AS fare_per_mile,
       CAST(SUM(CAST(base_passenger_fare AS DECIMAL(18,2))) AS DOUBLE) / (SUM(trip_time) / 60.0) AS fare_per_minute
FROM trip_records
WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
  AND base_passenger_fare IS NOT NULL AND trip_miles > 0 AND trip_time > 0
GROUP BY 1, 2
"""


def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-ride requests and matches per carrier."""
    return an.shared_ride_match_rate(_trips(spark, data_dir))


SHARED_RIDE_MATCH_RATE_SQL = f"""
SELECT carrier, trips, share_requests, share_matches,
       CASE WHEN share_requests > 0 THEN share_matches / share_requests END AS match_rate
FROM (SELECT {CARRIER_SQL} AS carrier, COUNT(*) AS trips,
             COUNT(*) FILTER (WHERE shared_request_flag = 'Y') AS share_requests,
             COUNT(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS share_matches
      FROM trip_records WHERE hvfhs_license_num IS NOT NULL GROUP BY 1)
"""


def wav_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheelchair-accessible vehicle requests and fulfilment per carrier."""
    return an.wav_fulfilment(_trips(spark, data_dir))


WAV_FULFILMENT_SQL = f"""
SELECT carrier, wav_requests, wav_served, wav_unrequested,
       CASE WHEN wav_requests > 0 THEN wav_served / wav_requests END AS fulfil_rate
FROM (SELECT {CARRIER_SQL} AS carrier,
             COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests,
             COUNT(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_served,
             COUNT(*) FILTER (WHERE wav_match_flag = 'Y' AND wav_request_flag IS DISTINCT FROM 'Y') AS wav_unrequested
      FROM trip_records WHERE hvfhs_license_num IS NOT NULL GROUP BY 1)
"""


def revenue_breakdown_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of each fare component, revenue and driver pay per carrier."""
    return an.revenue_breakdown_by_carrier(_trips(spark, data_dir))


REVENUE_BREAKDOWN_BY_CARRIER_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, COUNT(*) AS trips,
       {", ".join(f"CAST(SUM(CAST({p} AS DECIMAL(18,2))) AS DOUBLE) AS {p}" for p in
                  ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
                   "airport_fee", "tips", "driver_pay"])},
       CAST(SUM({REVENUE_DEC_SQL}) AS DOUBLE) AS total_revenue
FROM trip_records WHERE hvfhs_license_num IS NOT NULL GROUP BY 1
"""


def on_scene_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean on-scene-to-pickup delay and late arrivals per carrier."""
    return an.on_scene_delay_stats(_trips(spark, data_dir))


ON_SCENE_DELAY_STATS_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, COUNT(*) AS trips,
       AVG((epoch_us(pickup_datetime) - epoch_us(on_scene_datetime)) / 1e6) AS avg_delay_seconds,
       COUNT(*) FILTER (WHERE on_scene_datetime > pickup_datetime) AS after_pickup
FROM trip_records
WHERE hvfhs_license_num IS NOT NULL AND on_scene_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1
"""


def base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, licences and originating-base agreement per dispatching base."""
    return an.base_activity(_trips(spark, data_dir))


BASE_ACTIVITY_SQL = """
SELECT dispatching_base_num, COUNT(*) AS trips, COUNT(DISTINCT hvfhs_license_num) AS licences,
       COUNT(*) FILTER (WHERE originating_base_num = dispatching_base_num) AS same_origin,
       COUNT(*) FILTER (WHERE originating_base_num IS NOT NULL
                        AND originating_base_num IS DISTINCT FROM dispatching_base_num) AS other_origin,
       COUNT(*) FILTER (WHERE originating_base_num IS NULL) AS no_origin
FROM trip_records GROUP BY 1
"""


def trip_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded trip time against the pickup-to-dropoff clock per licence code."""
    return an.trip_time_consistency(_trips(spark, data_dir))


TRIP_TIME_CONSISTENCY_SQL = """
SELECT hvfhs_license_num, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE abs(trip_time - clock) > 60) AS off_by_more_than_60s,
       MAX(abs(trip_time - clock)) AS max_abs_diff
FROM (SELECT *, (epoch_us(dropoff_datetime) // 1000000) - (epoch_us(pickup_datetime) // 1000000) AS clock
      FROM trip_records
      WHERE trip_time IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
GROUP BY 1
"""


def top_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's ten zone-to-zone routes with the most trips."""
    return an.top_routes_per_carrier(_kept(spark, data_dir))


TOP_ROUTES_PER_CARRIER_SQL = f"""
SELECT carrier, CAST(rank AS INTEGER) AS rank, pickup_zone, dropoff_zone, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY trips DESC, pickup_zone, dropoff_zone) AS rank
  FROM (SELECT carrier, pickup_zone, dropoff_zone, COUNT(*) AS trips FROM ({KEPT_SQL}) GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def busiest_pickup_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones of each hour of day."""
    return an.busiest_pickup_zones_by_hour(_kept(spark, data_dir))


BUSIEST_PICKUP_ZONES_BY_HOUR_SQL = f"""
SELECT hour_in_day, CAST(rank AS INTEGER) AS rank, pickup_zone, trips, share FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_in_day ORDER BY trips DESC, pickup_zone) AS rank,
         trips / SUM(trips) OVER (PARTITION BY hour_in_day) AS share
  FROM (SELECT hour_in_day, pickup_zone, COUNT(*) AS trips FROM ({KEPT_SQL}) GROUP BY 1, 2))
WHERE rank <= 5
"""


def carrier_share_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the kept trips starting in each pickup zone."""
    return an.carrier_share_by_pickup_zone(_kept(spark, data_dir))


CARRIER_SHARE_BY_PICKUP_ZONE_SQL = f"""
SELECT pickup_zone, carrier, trips, trips / SUM(trips) OVER (PARTITION BY pickup_zone) AS share
FROM (SELECT pickup_zone, carrier, COUNT(*) AS trips FROM ({KEPT_SQL}) GROUP BY 1, 2)
"""


def route_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile wait per carrier and hour."""
    return an.route_wait_quantiles(_kept(spark, data_dir))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct route-hours per carrier, for sizing the summaries."""
    return an.distinct_routes_approx(_kept(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips per carrier and direction."""
    ensure_utc(spark)
    return an.airport_trip_summary(read_trips(spark, data_dir), read_zones(spark, data_dir))


AIRPORT_TRIP_SUMMARY_SQL = f"""
SELECT carrier, direction, COUNT(*) AS trips,
       CAST(SUM(revenue_dec) AS DOUBLE) / COUNT(revenue_dec) AS avg_revenue,
       CASE WHEN COUNT(tolls) > 0 THEN (COUNT(*) FILTER (WHERE tolls > 0)) / COUNT(tolls) END AS toll_share,
       AVG(airport_fee) AS avg_airport_fee
FROM (SELECT {CARRIER_SQL} AS carrier,
             CASE WHEN pickup_service_zone = 'airport' AND dropoff_service_zone = 'airport' THEN 'between_airports'
                  WHEN pickup_service_zone = 'airport' THEN 'from_airport'
                  WHEN dropoff_service_zone = 'airport' THEN 'to_airport' END AS direction,
             revenue_dec, tolls, airport_fee
      FROM ({ENRICHED_SQL}) e WHERE hvfhs_license_num IS NOT NULL)
WHERE direction IS NOT NULL
GROUP BY 1, 2
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    ensure_utc(spark)
    return an.borough_flow_matrix(read_trips(spark, data_dir), read_zones(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT pickup_borough, dropoff_borough, COUNT(*) AS trips,
       CAST(SUM(revenue_dec) AS DOUBLE) AS total_revenue, AVG(trip_miles) AS avg_trip_miles
FROM ({ENRICHED_SQL}) e
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY 1, 2
"""


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per pickup borough and hour, with each borough's share of
    the hour, for dispatch planning beside the route view."""
    return an.borough_hourly_demand(_kept(spark, data_dir))


BOROUGH_HOURLY_DEMAND_SQL = f"""
SELECT pickup_borough, hour_in_day, trips, trips / SUM(trips) OVER (PARTITION BY hour_in_day) AS share
FROM (SELECT pickup_borough, hour_in_day, COUNT(*) AS trips FROM ({KEPT_SQL}) GROUP BY 1, 2)
"""


def layer_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup-time coverage of the batch trips and the feed trips, and the
    trips of each that fall inside the other's range."""
    from ..operators.messages import typed_messages
    from ..sources.tables import read_feed
    ensure_utc(spark)
    return an.layer_time_coverage(read_trips(spark, data_dir), typed_messages(read_feed(spark, data_dir)))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and day, the most trips under way at one moment and when that was first reached, for fleet sizing."""
    folder = new_run_dir(spark, "trips_in_progress")
    fleet.changes(_trips(spark, data_dir)).write.parquet(folder)
    return fleet.peak_in_progress(spark.read.parquet(folder))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trip_records WHERE hvfhs_license_num IS NOT NULL AND dropoff_datetime > pickup_datetime),
trips AS (SELECT {CARRIER_SQL} AS carrier, pickup_datetime AT TIME ZONE 'UTC' AS began, dropoff_datetime AT TIME ZONE 'UTC' AS ended FROM t),
moments AS (SELECT carrier, began AS moment FROM trips UNION
            SELECT carrier, unnest(range(date_trunc('day', began) + INTERVAL 1 DAY, ended, INTERVAL 1 DAY)) FROM trips
            WHERE CAST(began AS DATE) < CAST(ended AS DATE)),
under_way AS (SELECT m.carrier, m.moment, COUNT(*) AS n FROM moments m JOIN trips t
              ON t.carrier = m.carrier AND t.began <= m.moment AND m.moment < t.ended GROUP BY 1, 2)
SELECT carrier, CAST(moment AS DATE) AS service_date, MAX(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM under_way GROUP BY 1, 2
"""


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2022, 12, 25)) -> DataFrame:
    """Expected trips per pickup zone and hour of the week from ``start`` (UTC, at midnight), beside those that came."""
    return forecast.zone_demand_forecast(_trips(spark, data_dir), start)


def estimate_route_price(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2022, 12, 1)) -> DataFrame:
    """Price and duration of trips from ``start`` (UTC) on per route and hour, as estimated from earlier ones and as they came."""
    return estimates.route_estimates(_kept(spark, data_dir), start)
