"""Shared fragments of the SQL that states each job's result.

The statements run on DuckDB over the input tables registered as views
under their own names; the test suite compares every job with its statement.
"""

# Lookup rows with a usable integer id (trimmed ASCII digits).
ZONES_MATCHABLE_SQL = """
SELECT CASE WHEN regexp_full_match(trim(locationid), '[0-9]+')
            THEN TRY_CAST(trim(locationid) AS BIGINT) END AS location_num,
       borough, zone, service_zone
FROM zone_lookup
WHERE regexp_full_match(trim(locationid), '[0-9]+')
"""

# Licence code decoded to the brand name; unknown codes stay as written.
CARRIER_SQL = """CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
 WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END"""

REVENUE_DEC_SQL = """(CAST(base_passenger_fare AS DECIMAL(18,2)) + CAST(tolls AS DECIMAL(18,2))
 + CAST(bcf AS DECIMAL(18,2)) + CAST(sales_tax AS DECIMAL(18,2))
 + CAST(congestion_surcharge AS DECIMAL(18,2)) + CAST(airport_fee AS DECIMAL(18,2))
 + CAST(tips AS DECIMAL(18,2)))"""

WAIT_SECONDS_SQL = "((epoch_us(pickup_datetime) // 1000000) - (epoch_us(request_datetime) // 1000000))"
PICKUP_HOUR_SQL = "CAST(hour(pickup_datetime AT TIME ZONE 'UTC') AS BIGINT)"



def enriched_sql(trips: str = "trip_records") -> str:
    """The enriched trips of a trip relation, revenue kept as an exact decimal."""
    return f"""
SELECT t.*,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
       {PICKUP_HOUR_SQL} AS hour_in_day,
       {REVENUE_DEC_SQL} AS revenue_dec,
       {WAIT_SECONDS_SQL} AS wait_time
FROM {trips} t
LEFT JOIN ({ZONES_MATCHABLE_SQL}) pz ON t.pulocationid = pz.location_num
LEFT JOIN ({ZONES_MATCHABLE_SQL}) dz ON t.dolocationid = dz.location_num
"""


def kept_sql(trips: str = "trip_records") -> str:
    """Enriched trips that can be filed under a route, with the carrier decoded."""
    return f"""
SELECT *, {CARRIER_SQL} AS carrier FROM ({enriched_sql(trips)}) e
WHERE hvfhs_license_num IS NOT NULL AND pickup_zone IS NOT NULL
  AND dropoff_zone IS NOT NULL AND hour_in_day IS NOT NULL
"""


ENRICHED_SQL = enriched_sql()
KEPT_SQL = kept_sql()

VIEW_MEASURES_SQL = """
       COUNT(congestion_surcharge) AS congestion_surcharge_count,
       CAST(SUM(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS total_congestion_surcharge,
       COUNT(tolls) AS tolls_count,
       CAST(SUM(CAST(tolls AS DECIMAL(18,2))) AS DOUBLE) AS total_tolls,
       COUNT(revenue_dec) AS revenue_count,
       CAST(SUM(revenue_dec) AS DOUBLE) AS total_revenue,
       COUNT(trip_time) AS trip_time_count,
       CAST(SUM(trip_time) AS BIGINT) AS total_trip_time,
       COUNT(wait_time) AS wait_time_count,
       CAST(SUM(wait_time) AS DOUBLE) AS total_wait_time
"""


def route_view_sql(kept_sql: str) -> str:
    """The route-hour view over a statement yielding kept trips."""
    return f"""
SELECT carrier, pickup_zone, dropoff_zone, hour_in_day, {VIEW_MEASURES_SQL}
FROM ({kept_sql}) k
GROUP BY carrier, pickup_zone, dropoff_zone, hour_in_day
"""


ROUTE_VIEW_SQL = route_view_sql(KEPT_SQL)

_TS_ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def typed_field_sql(col: str, type_name: str) -> str:
    """Strict typing of a text field, as the jobs do it."""
    t = f"trim({col})"
    if type_name == "timestamp":
        return f"(CASE WHEN regexp_full_match({t}, '{_TS_ISO_RE}') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%g') END)"
    if type_name == "bigint":
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"
    if type_name == "double":
        return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")
    return col
