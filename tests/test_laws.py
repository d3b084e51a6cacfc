"""Laws of the summaries: the merged result does not depend on where the feed
is cut between the layers, nor on partitioning or row order."""

import pytest
from pyspark.sql import functions as F

from ridelens.operators import aggregate as agg
from ridelens.operators import messages as msg
from ridelens.plans.batch import route_hourly_of
from ridelens.schemas import TRIP_COLUMNS
from ridelens.sources.tables import read_feed, read_trips, read_zones
from ridelens.streaming.speed_layer import speed_summary

from .conftest import data_dir


def _merged_at(spark, d, cut):
    trips, zones, feed = read_trips(spark, d), read_zones(spark, d), read_feed(spark, d)
    archived = msg.typed_messages(feed).where(F.col("msg_offset") <= cut).select(*TRIP_COLUMNS)
    batch = route_hourly_of(trips.unionByName(archived), zones)
    speed = speed_summary(feed.where(F.col("msg_offset") > cut), zones)
    return sorted(map(tuple, agg.merge_layers(batch, speed).drop("in_batch", "in_speed").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cut_offset_does_not_change_merged_totals(spark, folder):
    d = data_dir(folder)
    offsets = sorted(r[0] for r in read_feed(spark, d).select("msg_offset").collect())
    cuts = [-1, offsets[len(offsets) // 3], offsets[2 * len(offsets) // 3], offsets[-1]]
    results = [_merged_at(spark, d, c) for c in cuts]
    assert all(r == results[0] for r in results[1:])


def test_partitioning_and_order_do_not_matter(spark):
    d = data_dir("sf0.01")
    trips, zones = read_trips(spark, d), read_zones(spark, d)
    want = sorted(map(tuple, route_hourly_of(trips, zones).collect()))
    shuffled = trips.orderBy(F.rand(7)).repartition(13)
    assert sorted(map(tuple, route_hourly_of(shuffled, zones).collect())) == want


def test_hot_route_split_join_equals_plain_join(spark):
    """A third of the requests name one route, some have NULL fields (made up
    for the test); the split join returns what a plain left join returns."""
    from ridelens.operators import serving as sv
    from ridelens.plans.serving import merged_layers
    d = data_dir("sf0.01")
    merged = merged_layers(spark, d)
    reqs = spark.read.parquet(f"{d}/route_requests.parquet")
    hot = merged.first()
    n = reqs.count()
    extra = spark.range(n // 2).select(
        (F.col("id") + 10**15).alias("request_id"), F.current_timestamp().alias("requested_at"),
        F.lit(hot["carrier"]).alias("carrier"), F.lit(hot["pickup_zone"]).alias("pickup_location"),
        F.lit(hot["dropoff_zone"]).alias("dropoff_location"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.lit(str(hot["hour_in_day"]))).alias("hour"))
    reqs = reqs.unionByName(extra)
    got = sorted(map(tuple, sv.route_report(reqs, merged).collect()), key=str)
    r, m = reqs.alias("r"), merged.alias("m")
    plain = r.join(m, sv.request_match(r, m), "left").select(
        *[F.col(f"r.{c}").alias(c) for c in sv.REQUEST_COLUMNS], *sv.rounded_averages(merged))
    assert got == sorted(map(tuple, plain.collect()), key=str)
    assert len(got) == reqs.count()


def test_batch_publish_by_key_keeps_other_routes(spark):
    import tempfile
    from ridelens.plans.batch import build_batch_layer
    d = data_dir("odd")
    trips, zones = read_trips(spark, d), read_zones(spark, d)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = trips.where(F.month("pickup_datetime") <= 6)
    late = trips.where(F.month("pickup_datetime") > 6)
    first = build_batch_layer(spark, early, zones, root, prefix="upsert_probe")
    before = {tuple(r[1:5]): tuple(r) for r in first.collect()}
    after = {tuple(r[1:5]): tuple(r) for r in
             build_batch_layer(spark, late, zones, root, prefix="upsert_probe", rebuild=False).collect()}
    late_view = {tuple(r[0:4]) for r in route_hourly_of(late, zones).collect()}
    assert set(after) == set(before) | late_view
    for k, row in after.items():
        if k not in late_view:
            assert row == before[k]
