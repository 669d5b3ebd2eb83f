"""Run one job from the command line.

    python -m sensorlake signal_stats /data/feeds --output /data/out/signal_stats
    python -m sensorlake run_all_streams /data/feeds --live --target /data/live
    python -m sensorlake replay /data/raw --target /data/replayed

Jobs that take a ``--target`` keep their results and positions there, and the next run goes on from them. Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from . import catalog
from .config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=catalog.NAMES)
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--target", help="lasting folder of a job's results, offsets and checkpoints")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--live", action="store_true", help="run_all_streams: keep the queries running")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    fn = catalog.job(args.job)
    lasting = {"target": args.target} if args.target else {}
    if lasting and "target" not in inspect.signature(fn).parameters:
        parser.error(f"{args.job} keeps nothing between runs, so it takes no --target")
    if args.job == "run_all_streams" and args.live:
        fn(spark, args.tables_dir, live=True, **lasting).show(truncate=False)
        spark.streams.awaitAnyTermination()
        return
    result = fn(spark, args.tables_dir, **lasting)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
