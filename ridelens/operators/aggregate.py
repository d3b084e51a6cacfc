"""The route-hour summary and its merge across layers.

Totals are summed in integer units (cents for money, seconds for durations),
so every sum is exact, independent of row order and partitioning, and stays in
fast 64-bit codegen.  A summary groups by four keys: Spark runs one partial
aggregation per input partition and one final aggregation after a single
shuffle, so a hot route costs one row per partition, not one task's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import cents, dollars, route_key
from ..rules import UNIFIED, Profile
from ..schemas import MEASURES, MONEY_MEASURES, ROUTE_KEYS


def measure_units(df: DataFrame) -> dict:
    """Each measure of a kept trip in integer units."""
    return {
        "congestion_surcharge": cents("congestion_surcharge"),
        "tolls": cents("tolls"),
        "revenue": F.col("revenue_cents"),
        "trip_time": F.col("trip_time"),
        "wait_time": F.col("wait_time"),
    }


def _truncate_whole(units_sum, scale: int):
    """Exact integer sum in 1/scale units, truncated toward zero to whole units."""
    return ((units_sum - units_sum % scale) / scale).cast("bigint")


def raw_summary(kept: DataFrame, profile: Profile = UNIFIED,
                keys=ROUTE_KEYS, copies: str | None = None) -> DataFrame:
    """Per route: ``<m>_count`` and the exact integer total ``_units_<m>``.

    A row counts once, or as often as its column ``copies`` says, which can be
    negative.  A total beyond 64 bits, as bad trip times can give, is NULL for its route."""
    units = measure_units(kept)
    aggs = []
    for m in MEASURES:
        v = units[m]
        count = F.count(F.lit(1)) if profile.count_all_rows else F.count(v)
        if copies:
            n = F.col(copies)
            count = F.coalesce(F.sum(n if profile.count_all_rows else F.when(v.isNotNull(), n)), F.lit(0))
            v = F.try_multiply(v, n)
        aggs += [count.alias(f"{m}_count"), F.try_sum(v).alias(f"_units_{m}")]
    return kept.groupBy(*keys).agg(*aggs)


def publish_units(raw: DataFrame, profile: Profile = UNIFIED, keys=ROUTE_KEYS) -> DataFrame:
    """Turn integer totals into the published total columns.

    Unified: money as exact dollars (double), trip time bigint seconds, wait
    time double seconds.  Compat: every total truncated toward zero to whole
    units, all bigint, with the ``hourly_route`` string key in front.
    """
    cols = []
    for m in MEASURES:
        u = F.col(f"_units_{m}")
        if profile.truncate_totals:
            total = _truncate_whole(u, 100) if m in MONEY_MEASURES else u.cast("bigint")
        elif m in MONEY_MEASURES:
            total = dollars(u)
        elif m == "wait_time":
            total = u.cast("double")
        else:
            total = u.cast("bigint")
        cols += [F.col(f"{m}_count"), total.alias(f"total_{m}")]
    front = [route_key(*ROUTE_KEYS).alias("hourly_route")] if profile.truncate_totals else []
    return raw.select(*front, *keys, *cols)


def route_hourly(kept: DataFrame, profile: Profile = UNIFIED, copies: str | None = None) -> DataFrame:
    """The route-hour view of kept trips under a profile."""
    return publish_units(raw_summary(kept, profile, copies=copies), profile)


def view_to_units(view: DataFrame, extra=()) -> DataFrame:
    """A published unified view back to integer totals (exact for cent values)."""
    cols = []
    for m in MEASURES:
        t = F.col(f"total_{m}")
        u = cents(t) if m in MONEY_MEASURES else t.cast("bigint")
        cols += [F.col(f"{m}_count"), u.alias(f"_units_{m}")]
    return view.select(*ROUTE_KEYS, *extra, *cols)


def add_views(*views: DataFrame) -> DataFrame:
    """Add route views: counts added, non-NULL totals added, a total NULL only
    when NULL in every view.  Union then one grouped sum: one shuffle, no join."""
    parts = [view_to_units(v) for v in views]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(f"{m}_count").alias(f"{m}_count"),
                 F.try_sum(f"_units_{m}").alias(f"_units_{m}")]
    return publish_units(u.groupBy(*ROUTE_KEYS).agg(*aggs))


def merge_layers(batch_view: DataFrame, speed_view: DataFrame) -> DataFrame:
    """One row per route of either layer with summed counts and totals, and
    ``in_batch`` / ``in_speed`` flags.  The result does not depend on how trips
    are split between the layers."""
    b = view_to_units(batch_view, extra=[F.lit(True).alias("in_batch"), F.lit(False).alias("in_speed")])
    s = view_to_units(speed_view, extra=[F.lit(False).alias("in_batch"), F.lit(True).alias("in_speed")])
    aggs = [F.max("in_batch").alias("in_batch"), F.max("in_speed").alias("in_speed")]
    for m in MEASURES:
        aggs += [F.sum(f"{m}_count").alias(f"{m}_count"),
                 F.try_sum(f"_units_{m}").alias(f"_units_{m}")]
    merged = b.unionByName(s).groupBy(*ROUTE_KEYS).agg(*aggs)
    return publish_units(merged, keys=ROUTE_KEYS + ["in_batch", "in_speed"])


def route_averages(view: DataFrame) -> DataFrame:
    """The five averages of a view: total / count, NULL when the count is 0;
    trip and wait times in minutes.  No rounding."""
    def avg(m, scale=1.0):
        c = F.col(f"{m}_count")
        return F.when(c > 0, F.col(f"total_{m}").cast("double") / c / F.lit(scale))
    return view.select(
        *ROUTE_KEYS,
        avg("congestion_surcharge").alias("avg_congestion_surcharge"),
        avg("tolls").alias("avg_tolls"),
        avg("revenue").alias("avg_price"),
        avg("trip_time", 60.0).alias("avg_trip_time_min"),
        avg("wait_time", 60.0).alias("avg_wait_time_min"),
    )
