"""Estimates of price and duration must beat the usual means, and know nothing of the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.operators.enrich import kept_trips
from ridelens.operators.estimates import route_estimates
from ridelens.plans import analytics
from ridelens.schemas import ROUTE_KEYS
from ridelens.sources.tables import read_trips, read_zones

from .conftest import data_dir

START = dt.datetime(2022, 12, 1)


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01", "sf0.001", "odd"])
def test_errors_are_smaller_than_those_of_the_usual_means(spark, folder):
    rows = analytics.estimate_route_price(spark, data_dir(folder)).toPandas()
    assert len(rows) and not rows.duplicated(ROUTE_KEYS).any()
    for name in ("price", "minutes"):
        assert rows[f"estimated_{name}"].abs().max() < 1e9 and rows[f"estimated_{name}"].notna().all()
        error, usual = ((rows.trips * (rows[f"{c}_{name}"] - rows[f"actual_{name}"]) ** 2).sum() for c in ("estimated", "usual"))
        assert error <= 0.95 * usual


def test_later_trips_change_no_estimate(spark):
    d = data_dir("sf0.001")
    kept = kept_trips(read_trips(spark, d), read_zones(spark, d))
    # One later trip a route keeps the route in the result; its price and duration are made up.
    late = kept.where(F.col("pickup_datetime") >= F.lit(START)).where("revenue_cents IS NOT NULL AND trip_time IS NOT NULL").dropDuplicates(ROUTE_KEYS)
    late = late.withColumn("revenue_cents", F.lit(999999).cast(kept.schema["revenue_cents"].dataType)).withColumn("trip_time", F.lit(1).cast("long"))
    known = kept.where(F.col("pickup_datetime") < F.lit(START)).unionByName(late)
    columns = [*ROUTE_KEYS, "usual_price", "usual_minutes", "estimated_price", "estimated_minutes"]
    a, b = (route_estimates(t, START).select(columns).orderBy(ROUTE_KEYS).collect() for t in (kept, known))
    assert [r[:4] for r in a] == [r[:4] for r in b]
    assert [x for r in a for x in r[4:]] == pytest.approx([x for r in b for x in r[4:]])
    assert all(r["estimated_price"] == 0 and r["usual_price"] is None for r in route_estimates(late, START).collect())
    assert route_estimates(kept.limit(0), START).count() == 0
