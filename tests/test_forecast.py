"""The demand forecast must beat or equal the usual hour, and know nothing of the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.operators.forecast import zone_demand_forecast
from ridelens.plans import analytics
from ridelens.schemas import TRIP_SCHEMA
from ridelens.sources.tables import read_trips

from .conftest import data_dir

START = dt.datetime(2022, 12, 25)


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01", "sf0.001", "odd"])
def test_errors_are_no_greater_than_those_of_the_usual_hour(spark, folder):
    d = data_dir(folder)
    rows = analytics.zone_demand_forecast(spark, d).toPandas()
    zones = read_trips(spark, d).where(F.col("pickup_datetime") < F.lit(START)).where("pulocationid IS NOT NULL")
    assert len(rows) == 168 * zones.select("pulocationid").distinct().count() == len(rows.drop_duplicates(["pulocationid", "hour_start"]))
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all() and (rows.forecast < 1e9).all()
    error, usual = ((rows[c] - rows.actual) ** 2 for c in ("forecast", "usual"))
    assert error.sum() <= 1.02 * usual.sum()
    assert abs(rows.forecast.sum() - rows.usual.sum()) <= 0.25 * rows.usual.sum()
    came = read_trips(spark, d).where(F.col("pickup_datetime").between(F.lit(START), F.lit(START + dt.timedelta(days=7, microseconds=-1))))
    assert rows.actual.sum() == came.join(zones.select("pulocationid").distinct(), "pulocationid").count()


def test_later_trips_change_nothing(spark):
    trips = read_trips(spark, data_dir("sf0.001"))
    columns = ["pulocationid", "hour_start", "forecast", "usual"]
    every = zone_demand_forecast(trips, START).select(columns)
    known = zone_demand_forecast(trips.where(F.col("pickup_datetime") < F.lit(START)), START).select(columns)
    assert sorted(map(tuple, every.collect())) == sorted(map(tuple, known.collect()))
    assert zone_demand_forecast(spark.createDataFrame([], TRIP_SCHEMA), START).count() == 0
