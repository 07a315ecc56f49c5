"""Command line: run a session-analysis task, all session tasks, or the ad-click stream.

    python -m clickflow session-task --tables DIR --out DIR --task 4
    python -m clickflow all-tasks    --tables DIR --out DIR
    python -m clickflow ad-stream    --landing DIR --state DIR [--trigger 5]

Spark settings come from ``spark-submit`` or the environment (the web UI is
kept off); the session time zone is pinned to UTC by the jobs themselves.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("session-task", help="analyse one task and store its five result tables")
    one.add_argument("--tables", required=True, help="folder of the raw tables")
    one.add_argument("--out", required=True, help="folder of the result tables")
    one.add_argument("--task", type=int, required=True)
    every = sub.add_parser("all-tasks", help="analyse every valid session task")
    every.add_argument("--tables", required=True)
    every.add_argument("--out", required=True)
    stream = sub.add_parser("ad-stream", help="run the ad-click job over landed click files")
    stream.add_argument("--landing", required=True, help="folder the click records land in")
    stream.add_argument("--state", required=True, help="shared folder for tables and checkpoint")
    stream.add_argument("--trigger", type=int, default=5, help="seconds per micro-batch")
    stream.add_argument("--threshold", type=int, default=100)
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"clickflow-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "session-task":
        from clickflow.plans.session_analysis import session_analysis
        session_analysis(spark, args.tables, args.task, output_root=args.out).show(truncate=False)
    elif args.command == "all-tasks":
        from clickflow.plans.session_analysis import session_analysis_all_tasks
        session_analysis_all_tasks(spark, args.tables, output_root=args.out).show(truncate=False)
    else:
        from clickflow.streaming.ad_click_job import AdClickJob
        from clickflow.streaming.sources import read_click_files
        job = AdClickJob(spark, f"{args.state}/tables", args.threshold)
        query = job.start(read_click_files(spark, args.landing), f"{args.state}/checkpoint",
                          trigger_seconds=args.trigger)
        query.awaitTermination()


if __name__ == "__main__":
    main()
