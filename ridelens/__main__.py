"""Command line for the jobs, for use with spark-submit or python -m.

    python -m ridelens build-batch  --data DIR --out DIR
    python -m ridelens speed-layer  --data DIR --out DIR [--until-caught-up] [--echo N]
    python -m ridelens report       --data DIR --out DIR
    python -m ridelens ingest-pages --data DIR --out DIR
    python -m ridelens run-all      --data DIR --out DIR --landed DIR
    python -m ridelens reset-speed  --data DIR --out DIR [--cut-offset N]

``--data`` is a folder of ``<table>.parquet`` inputs; ``--out`` a shared folder
for outputs.  The speed layer resumes from its checkpoint under ``--out``, and
``report`` answers from what the other two have stored there.  ``run-all`` does all
of it once, with the trips read from a folder of landed CSV files.  With ``--kafka``
the speed layer reads a broker's topic instead of the feed table.  After a batch
rebuild, ``reset-speed`` lets the speed layer start anew.
"""

import argparse

from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ridelens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build-batch", "speed-layer", "report", "ingest-pages", "run-all", "reset-speed"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--out", required=True, help="shared folder for outputs and checkpoints")
        if name == "speed-layer":
            p.add_argument("--until-caught-up", action="store_true",
                           help="process what is available, then stop")
            p.add_argument("--echo", type=int, default=0, help="print this many updated routes per batch")
            p.add_argument("--kafka", metavar="SERVERS", help="read this broker instead of the feed table")
            p.add_argument("--topic", default="trips", help="the broker's topic")
            p.add_argument("--starting-offsets", default="latest", help="where a first run starts in the topic")
        if name == "run-all":
            p.add_argument("--landed", required=True, help="folder of landed trip CSV files")
        if name == "reset-speed":
            p.add_argument("--cut-offset", type=int, help="last feed offset that the batch layer has taken over")
    args = parser.parse_args(argv)
    spark = build_session("ridelens-" + args.command)
    out = args.out.rstrip("/")
    if args.command == "build-batch":
        from .plans.batch import batch_layer_build
        summary = batch_layer_build(spark, args.data, out_root=out, prefix="batch")
        print(f"published {summary.count()} routes under {out}")
    elif args.command == "speed-layer":
        from .plans.speed import feed_stream
        from .sources.tables import read_zones
        from .streaming import speed_layer as sl
        feed = (sl.read_feed_kafka(spark, args.kafka, args.topic, args.starting_offsets) if args.kafka
                else feed_stream(spark, args.data))
        sl.start_next_run(spark, feed, read_zones(spark, args.data), f"{out}/speed",
                          available_now=args.until_caught_up, echo_rows=args.echo).wait()
    elif args.command == "reset-speed":
        from .plans.speed import reset_speed_layer
        reset_speed_layer(spark, "speed_summary", f"{out}/speed", args.cut_offset)
        print("the next speed-layer run starts anew")
    elif args.command == "run-all":
        from .plans.speed import feed_stream
        from .plans.system import run_system
        from .sources.tables import read_requests, read_zones
        report = run_system(spark, args.landed, feed_stream(spark, args.data), read_zones(spark, args.data),
                            read_requests(spark, args.data), out)
        print(f"answered {report.count()} requests under {out}/report")
    elif args.command == "report":
        from .operators import serving as sv
        from .plans.serving import published_layers
        from .sinks.tables import overwrite_table
        from .streaming.speed_layer import current_generation
        from .sources.tables import read_requests
        speed = current_generation(spark, f"{out}/speed").sink
        report = sv.route_report(read_requests(spark, args.data), published_layers(spark, out, speed))
        overwrite_table(report, "route_report", f"{out}/report", sort_keys=["request_id"])
        print(f"answered {spark.table('route_report').count()} requests under {out}/report")
    elif args.command == "ingest-pages":
        from .plans.ingest import ingest_pages
        from .sources.tables import read_csv_lines
        run = ingest_pages(spark, read_csv_lines(spark, args.data), out)
        print(f"typed trips in table {run.trips_table}, set-aside lines in {run.quarantine_table}")
    spark.stop()


if __name__ == "__main__":
    main()
