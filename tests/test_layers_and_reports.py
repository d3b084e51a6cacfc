"""Laws of overlapping layers, reports as of a time, and coarser reports.  Rows are the tables' or made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens.operators import as_of, coarser, fleet, messages, overlap, repair
from ridelens.operators.enrich import kept_trips
from ridelens.plans import analytics, audits, batch, reports, serving, speed
from ridelens.schemas import ROUTE_KEYS, TRIP_COLUMNS, TRIP_SCHEMA
from ridelens.sources.tables import read_feed, read_requests, read_trips, read_zones
from ridelens.streaming.speed_layer import speed_summary

from .conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (reports.report_when_asked, reports.REPORT_WHEN_ASKED_SQL),
    (reports.report_with_fallback, reports.REPORT_WITH_FALLBACK_SQL),
    (reports.report_open_choices, reports.REPORT_OPEN_CHOICES_SQL),
    (analytics.peak_trips_in_progress, analytics.PEAK_TRIPS_IN_PROGRESS_SQL),
    (audits.clean_trips, audits.CLEAN_TRIPS_SQL),
    (speed.repair_speed_totals, speed.REPAIR_SPEED_TOTALS_SQL),
    (speed.live_zone_watch, speed.LIVE_ZONE_WATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("batch_until,live_from", [("2022-11-01", "2022-10-01"), ("2022-06-15", "2022-06-15"),
                                                   ("2030-01-01", "2001-01-01"), ("2001-01-01", "2001-01-01")])
def test_overlapping_layers_count_each_trip_once(spark, batch_until, live_from):
    d = data_dir("odd")
    trips, zones, requested = read_trips(spark, d), read_zones(spark, d), F.col("request_datetime")
    left = trips.where(requested.isNull() | (requested < F.lit(batch_until).cast("timestamp")))
    right = trips.where(requested >= F.lit(live_from).cast("timestamp"))
    want = _rows(batch.route_hourly_of(trips, zones))
    assert _rows(overlap.merge_overlapping(left, right, zones)) == want
    assert _rows(overlap.merge_overlapping(right, left, zones)) == want


def _trip(**values):
    return tuple(values.get(c) for c in TRIP_COLUMNS)


def test_copies_are_the_greater_number_of_both_layers(spark):
    at = dt.datetime(2022, 1, 1, 12)
    a, b = _trip(request_datetime=at, tips=1.0), _trip(request_datetime=at.replace(microsecond=400), tips=1.0)
    c, d = _trip(tips=2.0), _trip(request_datetime=at + dt.timedelta(days=9))
    left = spark.createDataFrame([a, a, b, c, d, d], TRIP_SCHEMA)
    right = spark.createDataFrame([a, c, c], TRIP_SCHEMA)
    got = Counter()
    for r in overlap.trips_of_both_layers(left, right).collect():
        got[r["tips"], r["request_datetime"]] += r["copies"]
    assert got == {(1.0, at): 3, (2.0, None): 2, (None, at + dt.timedelta(days=9)): 2}
    none = left.limit(0)
    assert overlap.trips_of_both_layers(left, none).agg(F.sum("copies")).first()[0] == 6
    assert overlap.trips_of_both_layers(none, none).count() == 0


def test_later_messages_never_change_an_answer(spark):
    d = data_dir("sf0.001")
    feed, zones, requests = read_feed(spark, d), read_zones(spark, d), read_requests(spark, d)
    view = batch.route_hourly_of(read_trips(spark, d), zones)
    hot = view.orderBy(F.desc("revenue_count")).first()
    live = messages.typed_messages(feed, keep=["broker_time"])
    times = [r[0] for r in feed.select("broker_time").orderBy("broker_time").collect()]
    route = (hot["carrier"], hot["pickup_zone"], hot["dropoff_zone"], str(hot["hour_in_day"]))
    asked = [(k, t, *route) for k, t in enumerate([*times[::20], dt.datetime(2030, 1, 1)])]
    requests = requests.union(spark.createDataFrame([(10**9 + k, *rest) for k, *rest in asked], requests.schema))
    end = dt.datetime(2023, 1, 8)

    def answers(until):
        kept = kept_trips(live.where(F.col("broker_time") <= F.lit(until)), zones)
        totals = as_of.totals_when_asked(as_of.timeline(requests, kept))
        return as_of.report_when_asked(requests, view, totals)

    every = answers(dt.datetime(2031, 1, 1)).cache()
    assert _rows(answers(end).where(F.col("requested_at") <= F.lit(end))) == _rows(every.where(F.col("requested_at") <= F.lit(end)))
    late = every.where("requested_at >= '2030-01-01'").drop("requested_at", "live_trips")
    merged = serving.merged_layers(spark, d)
    from ridelens.operators.serving import route_report
    assert _rows(late) == _rows(route_report(requests.where("requested_at >= '2030-01-01'"), merged))
    counts = [r["live_trips"] for r in every.where("request_id >= 1000000000").orderBy("requested_at").collect()]
    assert counts == sorted(counts)


def test_open_choices_hold_the_routes_own_report(spark):
    merged = serving.merged_layers(spark, data_dir("sf0.001")).cache()
    report = coarser.report_open_choices(merged)
    own = report.where(" AND ".join(f"{k} IS NOT NULL" for k in ROUTE_KEYS)).drop("priced_trips")
    from ridelens.operators.serving import all_routes_report
    assert _rows(own) == _rows(all_routes_report(merged))
    kinds = report.groupBy(*[F.col(k).isNull().alias(k) for k in ROUTE_KEYS]).agg(F.sum("priced_trips").alias("n")).collect()
    assert len(kinds) == 16 and len({r["n"] for r in kinds}) == 1


def test_peaks_of_long_and_touching_trips(spark):
    """Trips over midnight and over days, trips that meet at one moment, and repeated rows."""
    rng, day = random.Random(3), dt.datetime(2022, 5, 1)
    spans = [(0, 24), (22, 26), (26, 30), (30, 31), (20, 100), (96, 120), (5, 5), (9, 8)]
    spans += [(a, a + rng.randint(0, 30)) for a in rng.choices(range(72), k=60)]
    rows = [_trip(hvfhs_license_num="HV0003" if k % 3 else "X", pickup_datetime=day + dt.timedelta(hours=a),
                  dropoff_datetime=day + dt.timedelta(hours=b), trip_time=k) for k, (a, b) in enumerate(spans)]
    trips = spark.createDataFrame(rows + rows[:5] + [_trip(hvfhs_license_num="Y"), _trip()], TRIP_SCHEMA)
    want = {}
    for carrier in ("Uber", "X"):
        own = [s for k, s in enumerate(spans) if s[0] < s[1] and ("Uber" if k % 3 else "X") == carrier]
        for date in range(6):
            under_way = [(sum(a <= h < b for a, b in own), -h) for h in range(24 * date, 24 * date + 24)]
            n, ago = max(under_way)
            if n:
                want[carrier, (day + dt.timedelta(days=date)).date()] = (n, day + dt.timedelta(hours=-ago))
    got = {(r[0], r[1]): (r[2], r[3]) for r in fleet.peak_in_progress(fleet.changes(trips)).collect()}
    assert got == want


def test_corrected_totals_hold_every_due_message_once(spark):
    """The made-up log skips some messages, repeats others, and stops before the feed's end."""
    d = data_dir("sf0.001")
    feed, zones = read_feed(spark, d), read_zones(spark, d)
    least, most = feed.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    step = (most - least) // 10
    at = dt.datetime(2023, 1, 1)
    spans = [(least, least + 2 * step), (least + step, least + 4 * step), (least + 5 * step, least + 7 * step)]
    rows = [(k, 1, a, b, at, at) for k, (a, b) in enumerate(spans)] + [(3, 1, least + 7 * step, least + 8 * step, at, None),
                                                                     (4, 1, None, None, at, at)]
    log = spark.createDataFrame(rows, "batch_id long, attempt long, first_offset long, last_offset long, triggered_at timestamp, finished_at timestamp")
    logged = None
    for a, b in spans:
        part = feed.where(F.col("msg_offset").between(a, b))
        logged = part if logged is None else logged.unionByName(part)
    found = repair.corrections(log, feed, zones)
    fixed = repair.corrected(speed_summary(logged, zones), found)
    want = speed_summary(feed.where(F.col("msg_offset") <= least + 8 * step), zones)
    assert _rows(fixed.na.fill(0)) == _rows(want.na.fill(0))
