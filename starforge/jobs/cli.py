"""Command-line entry point for the jobs, for ``spark-submit``.

    spark-submit --py-files starforge.zip starforge/jobs/cli.py warehouse --songs S --logs L --output O
    python -m starforge.jobs.cli checked --songs S --logs L --output O --run-date 2018-11-30

Each command runs one job in the active (or a new) Spark session and prints a
one-line summary; the tables are what the job leaves in ``--output``.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starforge.jobs.checked import run_checked_star, run_delivered_dates
from starforge.jobs.common import read_songs
from starforge.jobs.immigration import run_immigration_from_csv, run_immigration_lake
from starforge.jobs.keyed import run_keyed_star
from starforge.jobs.lake import run_lake_from_files, run_lake_star
from starforge.jobs.query_tables import run_query_tables, run_query_tables_from_csv
from starforge.jobs.warehouse import run_warehouse_star
from starforge.streaming.logstream import stream_star_load


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge.jobs.cli", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("keyed", "warehouse", "lake", "checked"):
        p = sub.add_parser(name, help=f"{name} star load")
        p.add_argument("--songs", required=True, help="song records (Parquet)")
        p.add_argument("--logs", required=True, help="log events (Parquet)")
        p.add_argument("--output", required=True, help="location of the star tables")
        if name == "checked":
            p.add_argument("--run-date", required=True, help="run date, yyyy-MM-dd")
            p.add_argument("--reload-dimensions", action="store_true", help="empty the dimensions first")
    p = sub.add_parser("run-dates", help="checked star load of run dates from delivered log files")
    p.add_argument("--songs", required=True, help="song records (Parquet)")
    p.add_argument("--log-files", required=True, help="root of the delivered log files")
    p.add_argument("--output", required=True)
    p.add_argument("run_dates", nargs="+", help="run dates, yyyy-MM-dd")
    p = sub.add_parser("lake-files", help="lake star from delivered song and log files")
    p.add_argument("--song-files", required=True)
    p.add_argument("--log-files", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("query-tables-csv", help="play extract and lookup tables from delivered event CSV files")
    p.add_argument("--csv", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("immigration-csv", help="immigration lake from delivered side-data CSV files")
    p.add_argument("--arrivals", required=True, help="arrival records (Parquet)")
    p.add_argument("--csv", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("query-tables", help="play extract and lookup tables")
    p.add_argument("--logs", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("immigration", help="immigration lake")
    p.add_argument("--input", required=True, help="folder holding the raw tables as <name>.parquet")
    p.add_argument("--output", required=True)
    p = sub.add_parser("stream-star", help="load newly arrived log files into the star")
    p.add_argument("--source", required=True, help="folder receiving JSON Lines log files")
    p.add_argument("--songs", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True, help="progress checkpoint location")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    return parser


def main(argv: Sequence[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starforge-{args.job}").getOrCreate()
    if args.job == "keyed":
        result = run_keyed_star(spark, args.songs, args.logs, args.output)
    elif args.job == "warehouse":
        result = run_warehouse_star(spark, args.songs, args.logs, args.output)
    elif args.job == "lake":
        result = run_lake_star(spark, args.songs, args.logs, args.output)
    elif args.job == "checked":
        result = run_checked_star(spark, args.songs, args.logs, args.output, args.run_date, args.reload_dimensions)
    elif args.job == "run-dates":
        failures = run_delivered_dates(spark, args.songs, args.log_files, args.output, args.run_dates)
        summary = {"job": args.job, "output": args.output, "failed": failures}
        print(json.dumps(summary))
        return summary
    elif args.job == "lake-files":
        result = run_lake_from_files(spark, args.song_files, args.log_files, args.output)
    elif args.job == "query-tables-csv":
        result = run_query_tables_from_csv(spark, args.csv, args.output)
    elif args.job == "immigration-csv":
        result = run_immigration_from_csv(spark, args.arrivals, args.csv, args.output)
    elif args.job == "query-tables":
        result = run_query_tables(spark, args.logs, args.output)
    elif args.job == "immigration":
        result = run_immigration_lake(spark, args.input, args.output)
    else:
        songs = read_songs(spark, args.songs)
        result = stream_star_load(
            spark, args.source, songs, args.output, args.checkpoint, args.max_files_per_trigger
        )
    summary = {"job": args.job, "output": args.output, "rows": result.count()}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
