"""Data checks run before the summaries are rebuilt.

Each audit is one scan with conditional counts, or a grouped aggregation;
joins are only against the small, size-checked zone dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import be_bytes_to_long, known_carrier
from ..functions.parsing import zone_number
from ..rules import LICENCE_CARRIERS
from ..schemas import COUNTER_COLUMNS, REVENUE_PARTS, TRIP_COLUMNS
from ..session import sized_broadcast
from .dimensions import zone_map_by_number


def named_zone_ids(zones: DataFrame) -> DataFrame:
    """Integer zone ids that some lookup row with a non-NULL name matches."""
    return (zones.where(F.col("zone").isNotNull())
            .select(zone_number("locationid").alias("zone_id"))
            .where(F.col("zone_id").isNotNull()).distinct())


QUALITY_CHECKS = [
    "null_licence", "unknown_licence", "null_pickup_time", "pickup_outside_2022",
    "unmatched_pickup_zone", "unmatched_dropoff_zone", "negative_wait",
    "dropoff_before_pickup", "null_revenue_part", "negative_fare", "zero_trip_time",
]


#: A trip that fails one of these can't be filed under a route; the other checks only warn.
UNUSABLE_CHECKS = ["null_licence", "null_pickup_time", "unmatched_pickup_zone", "unmatched_dropoff_zone"]


def _checked(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, dict]:
    """The trips with what the checks need, and each check's condition for failing."""
    ids = sized_broadcast(named_zone_ids(zones))
    pu = ids.select(F.col("zone_id").alias("_pu_ok"))
    do = ids.select(F.col("zone_id").alias("_do_ok"))
    t = trips.join(pu, trips["pulocationid"] == pu["_pu_ok"], "left")
    t = t.join(do, t["dolocationid"] == do["_do_ok"], "left")
    lic, pick = F.col("hvfhs_license_num"), F.col("pickup_datetime")
    codes = [c for c, _ in LICENCE_CARRIERS]
    any_part_null = F.lit(False)
    for p in REVENUE_PARTS:
        any_part_null = any_part_null | F.col(p).isNull()
    return t, {
        "null_licence": lic.isNull(),
        "unknown_licence": lic.isNotNull() & ~lic.isin(codes),
        "null_pickup_time": pick.isNull(),
        "pickup_outside_2022": pick.isNotNull() & (F.year(pick) != 2022),
        "unmatched_pickup_zone": F.col("_pu_ok").isNull(),
        "unmatched_dropoff_zone": F.col("_do_ok").isNull(),
        "negative_wait": F.col("request_datetime") > pick,
        "dropoff_before_pickup": F.col("dropoff_datetime") < pick,
        "null_revenue_part": any_part_null,
        "negative_fare": F.col("base_passenger_fare") < 0,
        "zero_trip_time": F.col("trip_time") == 0,
    }


def trip_quality_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows failing each data check, with the total row count."""
    t, conditions = _checked(trips, zones)
    counts = t.agg(F.count(F.lit(1)).alias("total"),
                   *[F.count(F.when(conditions[c], 1)).alias(c) for c in QUALITY_CHECKS])
    return (counts.unpivot("total", QUALITY_CHECKS, "check_name", "failing")
            .select("check_name", "failing", "total"))


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip once, with its number of rows, whether it is usable, and the checks it fails.

    Rows are the same trip when all 24 columns are equal, NULL equal to NULL.
    ``failed_checks`` lists names in the order of QUALITY_CHECKS, joined by commas.
    """
    once = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    t, conditions = _checked(once, zones)
    usable = F.lit(True)
    for c in UNUSABLE_CHECKS:
        usable = usable & ~conditions[c]
    failed = F.concat_ws(",", *[F.when(conditions[c], c) for c in QUALITY_CHECKS])
    return t.select(*TRIP_COLUMNS, "copies", usable.alias("usable"), failed.alias("failed_checks"))


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip zone ids that match no named zone, per role, with trip counts."""
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("zone_id"))))
    used = (trips.select(roles.alias("r")).select("r.*").where(F.col("zone_id").isNotNull())
            .groupBy("role", "zone_id").agg(F.count(F.lit(1)).alias("trips")))
    return used.join(sized_broadcast(named_zone_ids(zones)), "zone_id", "left_anti") \
               .select("role", "zone_id", "trips")


def zone_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone id, each zone's share of all pickups and
    its published name.  One scan; partial aggregation absorbs hot zones."""
    roles = F.explode(F.array(
        F.struct(F.col("pulocationid").alias("zone_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
        F.struct(F.col("dolocationid").alias("zone_id"), F.lit(0).alias("pu"), F.lit(1).alias("do"))))
    g = (trips.select(roles.alias("r")).select("r.*").where(F.col("zone_id").isNotNull())
         .groupBy("zone_id").agg(F.sum("pu").alias("pickups"), F.sum("do").alias("dropoffs")))
    # The share's denominator is one number, computed by its own small job.
    total = trips.where(F.col("pulocationid").isNotNull()).count()
    share = F.col("pickups") / F.lit(total) if total else F.lit(None).cast("double")
    names = sized_broadcast(zone_map_by_number(zones))
    return (g.join(names, "zone_id", "left")
            .select("zone_id", "zone", "pickups", "dropoffs", share.alias("pickup_share")))


def licence_code_audit(trips: DataFrame) -> DataFrame:
    g = trips.groupBy(F.col("hvfhs_license_num").alias("licence_code")).agg(
        F.count(F.lit(1)).alias("trips"))
    brand = known_carrier("licence_code")
    return g.select("licence_code", F.coalesce(brand, F.col("licence_code")).alias("carrier"),
                    (brand.isNotNull()).alias("known"), "trips")


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with two or more copies."""
    return (trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def zone_lookup_audit(zones: DataFrame) -> DataFrame:
    z = zones.select("locationid", "zone").where(F.col("zone").isNotNull()).distinct()
    ids = (z.groupBy("locationid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
           .select(F.lit("id_many_names").alias("kind"), F.col("locationid").alias("subject"), "n"))
    names = (z.groupBy("zone").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
             .select(F.lit("name_many_ids").alias("kind"), F.col("zone").alias("subject"), "n"))
    return ids.unionByName(names)


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per (row_key, qualifier): the newest cell value, version and row counts."""
    return cells.groupBy("row_key", "qualifier").agg(
        F.max_by("cell_value", "version_ts").alias("latest"),
        F.count_distinct("version_ts").alias("versions"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.octet_length("cell_value") != 8, 1)).alias("bad_length"))


def store_cell_audit(cells: DataFrame) -> DataFrame:
    pairs = latest_cells(cells)
    n_keys = cells.select(F.count_distinct("row_key")).first()[0]
    decoded = be_bytes_to_long("latest")
    return pairs.groupBy("qualifier").agg(
        F.sum("cells").alias("cells"),
        F.count(F.lit(1)).alias("row_keys"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("multi_version"),
        F.sum("bad_length").alias("bad_length"),
        (F.lit(n_keys) - F.count(F.lit(1))).alias("missing_keys"),
        F.count(F.when(decoded < 0, 1)).alias("negative_latest"))


def cells_to_summary(cells: DataFrame, family: str = "stats") -> DataFrame:
    """Decode counter cells into one typed summary row per row key, taking
    each cell's newest version; exact 64-bit values, other lengths NULL."""
    pairs = latest_cells(cells)
    aggs = [F.max(F.when(F.col("qualifier") == f"{family}:{c}", be_bytes_to_long("latest"))).alias(c)
            for c in COUNTER_COLUMNS]
    return pairs.groupBy(F.col("row_key").alias("hourly_route")).agg(*aggs)
