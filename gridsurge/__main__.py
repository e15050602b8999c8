"""Command line: run the surge job and its table writers.

    python -m gridsurge alerts   --tables DIR --out PATH
    python -m gridsurge backfill --tables DIR --table PATH
    python -m gridsurge ingest   --tables DIR --events PATH --quarantine PATH
    python -m gridsurge stream   --broker HOST:PORT --sink PATH --checkpoint PATH [--console]

``--tables`` is a folder with driver_pings.parquet and ride_requests.parquet.
Surge parameters default to the job's values and can be changed with
--decimals, --window, --threshold and --cap.
"""

from __future__ import annotations

import argparse

from .config import BrokerParams, SurgeParams


def _params(args) -> SurgeParams:
    return SurgeParams(grid_decimals=args.decimals, window_seconds=args.window,
                       threshold=args.threshold, cap=args.cap)


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="gridsurge")
    parser.add_argument("--decimals", type=int, default=2)
    parser.add_argument("--window", type=int, default=10)
    parser.add_argument("--threshold", type=float, default=1.5)
    parser.add_argument("--cap", type=float, default=3.0)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("alerts", help="surge alerts from stored topic records")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("backfill", help="recompute alerts into an hour-partitioned table")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", required=True)
    p = sub.add_parser("ingest", help="land the event and quarantine tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("stream", help="the live job on the two broker topics")
    p.add_argument("--broker", default=BrokerParams.bootstrap_servers)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--driver-topic", default=BrokerParams.driver_topic)
    p.add_argument("--request-topic", default=BrokerParams.request_topic)
    p.add_argument("--lines", action="store_true", help="write alert lines as text instead of Parquet rows")
    p.add_argument("--clock", choices=("processing", "broker"), default="processing",
                   help="arrival time: when the batch runs, or the record's broker timestamp")
    p.add_argument("--delay", type=int,
                   help="seconds by which partitions may lag; required with --clock broker")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.clock == "broker" and not args.delay:
        parser.error("--clock broker needs a --delay, or records of lagging partitions are lost")

    from .session import build_session

    spark = build_session()
    params = _params(args)
    if args.command == "alerts":
        from .plans import core

        core.surge_alerts(spark, args.tables, params).write.mode("overwrite").parquet(args.out)
    elif args.command == "backfill":
        from .plans import writes

        writes.surge_alerts_backfill(spark, args.tables, args.table, params)
    elif args.command == "ingest":
        from .plans import writes

        writes.ingest(spark, args.tables, args.events, args.quarantine, params)
    elif args.command == "stream":
        from .streaming import jobs, sources

        broker = BrokerParams(bootstrap_servers=args.broker, driver_topic=args.driver_topic,
                              request_topic=args.request_topic)
        drivers = sources.driver_source(spark, broker, clock=args.clock)
        requests = sources.request_source(spark, broker, clock=args.clock)
        heartbeat = sources.live_clock(spark, lag_seconds=args.delay or 0)
        alerts = jobs.alert_stream(drivers, requests, params, clock=heartbeat, delay=f"{args.delay or 0} seconds")
        start = jobs.start_alert_lines if args.lines else jobs.start_append
        start(alerts, jobs.SinkSpec(args.sink, f"{args.checkpoint}/alerts", trigger_seconds=1))
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
