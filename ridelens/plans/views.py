"""Ad hoc SQL over trips, zones and enriched trips."""

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import enrich
from ..session import ensure_utc
from ..sinks.tables import register_views
from ..sources.tables import read_trips, read_zones


def register_trip_views(spark: SparkSession, data_dir: str, prefix: str = "") -> dict:
    """Register ``trips``, ``zones`` and ``enriched_trips`` as temporary views
    for analysts' SQL; returns the view names."""
    ensure_utc(spark)
    trips, zones = read_trips(spark, data_dir), read_zones(spark, data_dir)
    names = {"trips": f"{prefix}trips", "zones": f"{prefix}zones", "enriched_trips": f"{prefix}enriched_trips"}
    register_views(**{names["trips"]: trips, names["zones"]: zones,
                      names["enriched_trips"]: enrich(trips, zones)})
    return names


def adhoc_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and run an analyst's query over all three: rows
    per view, counted by Spark SQL."""
    n = register_trip_views(spark, data_dir)
    return spark.sql(
        f"SELECT 'trips' AS view_name, COUNT(*) AS row_count FROM {n['trips']} "
        f"UNION ALL SELECT 'zones', COUNT(*) FROM {n['zones']} "
        f"UNION ALL SELECT 'enriched_trips', COUNT(*) FROM {n['enriched_trips']}")
