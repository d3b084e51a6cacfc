"""Expected trips per pickup zone and hour of the coming week.

Most zones have few trips in any one hour, so their own past is a noisy guide.  Each
zone's hours are drawn towards the hours of the whole city, the more so the less the
zones' hours have differed beyond chance.  Weekdays and the last four weeks raise or
lower all zones alike, again only as far as they stand out from chance.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Whole weeks, so that each weekday counts as often.
PAST_DAYS = 350
RECENT_DAYS = 28


def _beyond_chance(counts: dict, expected: float) -> dict:
    """How far each count stands out from the expected one, as a factor; chance alone gives factors near 1."""
    spread = sum((n - expected) ** 2 / expected for n in counts.values()) if expected else 0.0
    share = max(0.0, 1 - len(counts) / spread) if spread else 0.0
    return {k: 1 + share * (n / expected - 1) if expected else 1.0 for k, n in counts.items()}


def zone_demand_forecast(trips: DataFrame, start: dt.datetime) -> DataFrame:
    """For every zone with a trip before ``start`` and each hour of the seven days from then.

    ``forecast`` is learned from trips before ``start`` alone; ``usual`` is the zone's mean
    in that hour of day over the past days; ``actual`` counts the trips that came.
    """
    at, first = F.col("pickup_datetime"), F.lit(start - dt.timedelta(days=PAST_DAYS))
    trips = trips.where("pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL").select("pulocationid", "pickup_datetime")
    past = trips.where((at >= first) & (at < F.lit(start)))

    # 24 hours, 7 weekdays and two totals are all that reaches the driver.
    recent = (at >= F.lit(start - dt.timedelta(days=RECENT_DAYS))).alias("recent")
    seen = past.groupBy(F.hour(at).alias("hour"), F.dayofweek(at).alias("day"), recent).count().collect()
    total = sum(r["count"] for r in seen)
    by_hour, by_day, late = dict.fromkeys(range(24), 0), dict.fromkeys(range(1, 8), 0), 0
    for r in seen:
        by_hour[r["hour"]] += r["count"]
        by_day[r["day"]] += r["count"]
        late += r["count"] * r["recent"]
    days = _beyond_chance(by_day, total / 7)
    level = _beyond_chance({"late": late}, total * RECENT_DAYS / PAST_DAYS)["late"]

    def lookup(values: dict, key) -> F.Column:
        return F.create_map(*[F.lit(x) for k, v in values.items() for x in (k, float(v))])[key]

    zones = trips.where(at < F.lit(start)).select("pulocationid").distinct()
    cells = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(
        past.groupBy("pulocationid", F.hour(at).alias("hour")).agg(F.count("*").alias("n")), ["pulocationid", "hour"], "left").na.fill(0)
    whole = F.sum("n").over(Window.partitionBy("pulocationid"))
    cells = cells.withColumn("expected", whole * lookup({h: n / total if total else 0 for h, n in by_hour.items()}, F.col("hour")))
    excess, square = cells.agg(F.sum((F.col("n") - F.col("expected")) ** 2 - F.col("expected")), F.sum(F.col("expected") ** 2)).first()
    varied = max(0.0, excess / square) if square else 0.0
    own = varied * F.col("expected") / (1 + varied * F.col("expected"))
    mean = (F.col("expected") + own * (F.col("n") - F.col("expected"))) / PAST_DAYS

    end = start + dt.timedelta(days=7)
    came = trips.where((at >= F.lit(start)) & (at < F.lit(end))).groupBy(
        "pulocationid", F.date_trunc("hour", at).alias("hour_start")).agg(F.count("*").alias("actual"))
    week = cells.withColumn("hour_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda d: F.lit(start) + F.make_dt_interval(days=d, hours=F.col("hour")))))
    return week.join(came, ["pulocationid", "hour_start"], "left").select(
        "pulocationid", "hour_start", (mean * lookup(days, F.dayofweek("hour_start")) * level).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), (F.col("n") / PAST_DAYS).alias("usual"))
