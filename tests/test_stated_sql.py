"""Each job against the SQL that states its result, run on DuckDB.

Both the regular tables and the small odd copy (nulls, repeated rows,
repeated keys) are checked.
"""

import pytest

from ridelens.plans import analytics, audits, batch, serving, speed

from .conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (batch.route_hourly_view, batch.ROUTE_HOURLY_VIEW_SQL),
    (batch.enrich_trips, batch.ENRICH_TRIPS_SQL),
    (batch.route_hourly_compat, batch.ROUTE_HOURLY_COMPAT_SQL),
    (batch.route_averages, batch.ROUTE_AVERAGES_SQL),
    (batch.batch_layer_build, batch.BATCH_LAYER_BUILD_SQL),
    (batch.incremental_view_update, batch.INCREMENTAL_VIEW_UPDATE_SQL),
    (analytics.carrier_hourly_profile, analytics.CARRIER_HOURLY_PROFILE_SQL),
    (analytics.daily_carrier_revenue, analytics.DAILY_CARRIER_REVENUE_SQL),
    (analytics.monthly_carrier_trend, analytics.MONTHLY_CARRIER_TREND_SQL),
    (analytics.fare_per_mile_by_hour, analytics.FARE_PER_MILE_BY_HOUR_SQL),
    (analytics.shared_ride_match_rate, analytics.SHARED_RIDE_MATCH_RATE_SQL),
    (analytics.wav_fulfilment, analytics.WAV_FULFILMENT_SQL),
    (analytics.revenue_breakdown_by_carrier, analytics.REVENUE_BREAKDOWN_BY_CARRIER_SQL),
    (analytics.on_scene_delay_stats, analytics.ON_SCENE_DELAY_STATS_SQL),
    (analytics.base_activity, analytics.BASE_ACTIVITY_SQL),
    (analytics.trip_time_consistency, analytics.TRIP_TIME_CONSISTENCY_SQL),
    (analytics.top_routes_per_carrier, analytics.TOP_ROUTES_PER_CARRIER_SQL),
    (analytics.busiest_pickup_zones_by_hour, analytics.BUSIEST_PICKUP_ZONES_BY_HOUR_SQL),
    (analytics.carrier_share_by_pickup_zone, analytics.CARRIER_SHARE_BY_PICKUP_ZONE_SQL),
    (analytics.airport_trip_summary, analytics.AIRPORT_TRIP_SUMMARY_SQL),
    (analytics.borough_flow_matrix, analytics.BOROUGH_FLOW_MATRIX_SQL),
    (analytics.borough_hourly_demand, analytics.BOROUGH_HOURLY_DEMAND_SQL),
    (analytics.layer_time_coverage, speed.LAYER_TIME_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


AUDIT_CASES = [
    (audits.trip_quality_summary, audits.TRIP_QUALITY_SUMMARY_SQL),
    (audits.unmatched_zone_ids, audits.UNMATCHED_ZONE_IDS_SQL),
    (audits.zone_activity, audits.ZONE_ACTIVITY_SQL),
    (audits.licence_code_audit, audits.LICENCE_CODE_AUDIT_SQL),
    (audits.duplicate_trip_rows, audits.DUPLICATE_TRIP_ROWS_SQL),
    (audits.zone_lookup_audit, audits.ZONE_LOOKUP_AUDIT_SQL),
    (audits.store_cell_audit, audits.STORE_CELL_AUDIT_SQL),
    (audits.cells_to_summary, audits.CELLS_TO_SUMMARY_SQL),
    (audits.hot_route_requests, audits.HOT_ROUTE_REQUESTS_SQL),
    (audits.publish_lookup_maps, audits.PUBLISH_LOOKUP_MAPS_SQL),
    (audits.query_options, audits.QUERY_OPTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", AUDIT_CASES, ids=[c[0].__name__ for c in AUDIT_CASES])
def test_audit_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)

SPEED_CASES = [
    (speed.decode_messages, speed.DECODE_MESSAGES_SQL),
    (speed.admit_messages, speed.ADMIT_MESSAGES_SQL),
    (speed.type_messages, speed.TYPE_MESSAGES_SQL),
    (speed.archive_feed_trips, speed.ARCHIVE_FEED_TRIPS_SQL),
    (speed.message_quarantine, speed.MESSAGE_QUARANTINE_SQL),
    (speed.trip_increments, speed.TRIP_INCREMENTS_SQL),
    (speed.speed_summary_compat, speed.SPEED_SUMMARY_COMPAT_SQL),
    (speed.speed_layer_summary, speed.SPEED_LAYER_SUMMARY_SQL),
    (speed.publish_speed_summary, speed.PUBLISH_SPEED_SUMMARY_SQL),
    (speed.reset_speed_summary, speed.RESET_SPEED_SUMMARY_SQL),
    (speed.layer_handover, speed.LAYER_HANDOVER_SQL),
    (speed.late_messages, speed.LATE_MESSAGES_SQL),
    (speed.resent_messages, speed.RESENT_MESSAGES_SQL),
    (speed.feed_volume_by_hour, speed.FEED_VOLUME_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SPEED_CASES, ids=[c[0].__name__ for c in SPEED_CASES])
def test_speed_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)

SERVING_CASES = [
    (serving.merge_layers, serving.MERGE_LAYERS_SQL),
    (serving.route_report, serving.ROUTE_REPORT_SQL),
    (serving.report_rows, serving.REPORT_ROWS_SQL),
    (serving.all_routes_report, serving.ALL_ROUTES_REPORT_SQL),
    (serving.lookup_routes, serving.LOOKUP_ROUTES_SQL),
    (serving.layer_overlap, serving.LAYER_OVERLAP_SQL),
    (serving.request_hit_rate, serving.REQUEST_HIT_RATE_SQL),
    (serving.route_report_compat, serving.ROUTE_REPORT_COMPAT_SQL),
    (serving.reconcile_store_with_feed, serving.RECONCILE_STORE_WITH_FEED_SQL),
    (serving.route_monthly_report, serving.ROUTE_MONTHLY_REPORT_SQL),
    (serving.summary_to_cells, serving.SUMMARY_TO_CELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SERVING_CASES, ids=[c[0].__name__ for c in SERVING_CASES])
def test_serving_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)
