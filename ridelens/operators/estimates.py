"""What a trip will cost and how long it will take, on any route at any hour.

Most routes have few trips in any one hour, so their own mean is a noisy guide.  Each
estimate starts from the mean of all trips and moves towards the means of ever narrower
groups of them: same pickup zone, same route, same carrier, same hour.  How far depends
on a group's number of trips and on how much such groups differ beyond chance.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ROUTE_KEYS
from ..session import new_run_dir

GROUPS = [["pickup_zone"], ["pickup_zone", "dropoff_zone"], ["pickup_zone", "dropoff_zone", "carrier"], ROUTE_KEYS]


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(20,0)")).cast("double")


def route_estimates(kept: DataFrame, start: dt.datetime) -> DataFrame:
    """For every route and hour with a trip from ``start`` on: what came, what was usual before, and the estimate.

    ``kept`` are trips with ``revenue_cents``, ``trip_time`` and zone names.  Estimates know
    only trips before ``start``; without any they are 0, and what was usual is NULL.
    """
    units = {"price": (F.col("revenue_cents"), 100), "minutes": (F.col("trip_time"), 60)}
    kept = kept.where("revenue_cents IS NOT NULL AND trip_time IS NOT NULL AND pickup_datetime IS NOT NULL")
    past = F.col("pickup_datetime") < F.lit(start)
    cells = kept.groupBy(*ROUTE_KEYS).agg(
        F.count_if(past).alias("n"), F.count_if(~past).alias("trips"),
        *[f for name, (value, scale) in units.items() for f in (
            (_exact_sum(F.when(past, value)) / scale).alias(f"{name}_sum"),
            (_exact_sum(F.when(~past, value)) / scale).alias(f"{name}_came"),
            F.sum(F.when(past, (value / scale) ** 2)).alias(f"{name}_squares"))])
    # A pickup zone has at most as many cells as there are routes from it and hours, and all groups lie within one.
    for level, keys in enumerate(GROUPS):
        group = Window.partitionBy(*keys)
        cells = cells.withColumns({f"n_{level}": F.sum("n").over(group)} | {
            f"{name}_{level}": F.sum(f"{name}_sum").over(group) / F.nullif(F.col(f"n_{level}"), F.lit(0)) for name in units})
    folder = f"{new_run_dir(kept.sparkSession, 'estimates')}/cells"
    cells.write.parquet(folder)
    cells = kept.sparkSession.read.parquet(folder)

    # One row of totals for each kind of group reaches the driver.
    total = cells.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("cells"), *[f for name in units for f in (
        F.sum(f"{name}_sum").alias(name),
        F.sum(F.col(f"{name}_squares") - F.col(f"{name}_sum") ** 2 / F.nullif(F.col("n"), F.lit(0))).alias(f"{name}_noise"))]).first()
    n = total["n"] or 0
    mean = {name: total[name] / n if n else None for name in units}
    noise = {name: max(0.0, total[f"{name}_noise"] or 0.0) / max(1, n - total["cells"]) for name in units}
    estimate = {name: F.lit(mean[name] or 0.0) for name in units}
    for level in range(len(GROUPS)):
        size = F.col(f"n_{level}")
        apart = {name: F.col(f"{name}_{level}") - estimate[name] for name in units}
        spread = cells.where("n > 0").agg(F.sum(F.col("n") / size).alias("groups"), *[
            F.sum(F.col("n") * apart[name] ** 2).alias(name) for name in units]).first()
        for name in units:
            varied = max(0.0, spread[name] - noise[name] * spread["groups"]) / n if n else 0.0
            if varied:
                weight = size * varied / (size * varied + noise[name])
                estimate[name] = estimate[name] + F.coalesce(weight * apart[name], F.lit(0.0))
    return cells.where("trips > 0").select(*ROUTE_KEYS, "trips", *[f for name in units for f in (
        (F.col(f"{name}_came") / F.col("trips")).alias(f"actual_{name}"),
        F.coalesce(F.col(f"{name}_sum") / F.nullif(F.col("n"), F.lit(0)), F.lit(mean[name])).cast("double").alias(f"usual_{name}"),
        estimate[name].alias(f"estimated_{name}"))])
