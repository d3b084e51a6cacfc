"""How many trips are under way at once.

Every pickup adds one and every dropoff takes one away; the running sum over time is
the number under way.  The sum is taken minute by minute: the changes of all minutes
before give each minute its opening number, so one carrier's busy day is summed by
many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import carrier_of
from ..schemas import TRIP_COLUMNS


def changes(trips: DataFrame) -> DataFrame:
    """Per carrier and moment, by how much the number of trips under way changes.

    Each midnight that a trip runs past is listed, be it without a change, so that
    every date it touches has a moment.  Identical trip rows are one trip.
    """
    usable = trips.where("hvfhs_license_num IS NOT NULL AND dropoff_datetime > pickup_datetime")
    usable = usable.select(*TRIP_COLUMNS).distinct().select(carrier_of("hvfhs_license_num").alias("carrier"), "pickup_datetime", "dropoff_datetime")
    ends = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))).alias("end")
    moments = usable.select("carrier", ends).select("carrier", "end.*")
    # Few pairs of dates are left of all the trips that run past midnight.
    nights = usable.select("carrier", F.to_date("pickup_datetime").alias("from"), F.to_date("dropoff_datetime").alias("to"))
    nights = nights.where("from < to").distinct().select(
        "carrier", F.explode(F.expr("sequence(timestamp(from + 1), timestamp(to), INTERVAL 1 DAY)")).alias("at"), F.lit(0).alias("change"))
    return moments.unionByName(nights).groupBy("carrier", "at").agg(F.sum("change").alias("change"))


def peak_in_progress(changes_: DataFrame) -> DataFrame:
    """Per carrier and UTC date, the most trips under way at one moment, and the first such moment.

    ``changes_`` is read twice.  Dates on which nothing is under way have no row.
    """
    moments = changes_.withColumn("minute", F.date_trunc("minute", "at"))
    earlier = Window.partitionBy("carrier").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    opening = moments.groupBy("carrier", "minute").agg(F.sum("change").alias("change")).select(
        "carrier", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy("carrier", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = moments.withColumn("so_far", F.sum("change").over(so_far)).join(opening, ["carrier", "minute"])
    under_way = under_way.select("carrier", "at", (F.col("opening") + F.col("so_far")).alias("n")).where("n > 0")
    # Of equal numbers the earliest moment is the greatest when negated.
    best = F.max(F.struct("n", (-F.unix_micros("at")).alias("ago"))).alias("best")
    return under_way.groupBy("carrier", F.to_date("at").alias("service_date")).agg(best).select(
        "carrier", "service_date", F.col("best.n").alias("peak"), F.timestamp_micros(-F.col("best.ago")).alias("peak_at"))
