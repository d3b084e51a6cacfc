"""ridelens: a PySpark analytics engine for ride-hail trip records.

The library keeps a route-hour summary of trip measures (congestion surcharge,
tolls, price, trip time and wait time) per carrier, pickup zone, dropoff zone
and hour of day.  A batch layer rebuilds the summary from historical trips, a
Structured Streaming speed layer keeps it current from a live JSON feed, and a
serving layer merges both to answer report requests for any number of routes
in one job.

Every transformation is a ``DataFrame -> DataFrame`` function, so the batch
and streaming jobs share one implementation.
"""

__version__ = "0.1.0"
