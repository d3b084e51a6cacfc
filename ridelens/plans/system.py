"""The whole system in one run: landed files and the live feed in, stored summaries and answered requests out."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import serving as sv
from ..schemas import TRIP_COLUMNS
from ..session import ensure_utc
from ..sinks.tables import overwrite_table
from ..sources.csv_pages import read_landed_files
from ..streaming import speed_layer as sl
from .batch import build_batch_layer
from .ingest import ingest_pages
from .serving import published_layers


def run_system(spark: SparkSession, landed: str, feed: DataFrame, zones: DataFrame, requests: DataFrame,
               out_root: str) -> DataFrame:
    """Load the CSV files in ``landed``, build the batch layer, catch up with the feed, and answer all requests.

    The requests are answered from the two stored summaries alone.  Everything is stored
    under ``out_root``: a second run there replaces the trips, the batch summary and the
    report, and reads only what the feed has gained.
    """
    ensure_utc(spark)
    loaded = ingest_pages(spark, read_landed_files(spark, landed), out_root)
    build_batch_layer(spark, spark.table(loaded.trips_table).select(*TRIP_COLUMNS), zones, out_root)
    run = sl.start_next_run(spark, feed, zones, f"{out_root}/speed", available_now=True)
    run.wait()
    run.table.compact(spark)
    report = sv.route_report(requests, published_layers(spark, out_root, run.table.root))
    return overwrite_table(report, "route_report", f"{out_root}/report", sort_keys=["request_id"])
