"""Command line: ``python -m scorelens list``,
``python -m scorelens run JOB DATA_DIR OUT [--format parquet|tsv|jsonl] [--master local[8]]`` or
``python -m scorelens ingest RAW_DIR DATA_DIR [--suffix .dat] [--encoding UTF-8]``.

``run`` computes one job over the tables in DATA_DIR and writes its rows to OUT;
``ingest`` turns a raw tab-separated dump into the Parquet tables the jobs read.
Jobs that write their own tables also write them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from scorelens.jobs import discover


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "tsv", "jsonl"])
    run.add_argument("--master", default=None, help="e.g. local[8]; default: the session's own")
    ingest = sub.add_parser("ingest", help="turn a raw tab-separated dump into Parquet tables")
    ingest.add_argument("raw_dir")
    ingest.add_argument("data_dir")
    ingest.add_argument("--suffix", default=".dat")
    ingest.add_argument("--encoding", default="UTF-8")
    ingest.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = discover()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in jobs:
        parser.error(f"unknown job {args.job}; see `python -m scorelens list`")

    from pyspark.sql import SparkSession

    from scorelens.sources.text import write_jsonl, write_tsv
    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"scorelens {args.command}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "ingest":
        from scorelens.plans.ingest import ingest_raw_dump
        for row in ingest_raw_dump(spark, args.raw_dir, args.data_dir, args.suffix, args.encoding).collect():
            print(f"{row.table}: {row.lines} lines, {row.rejected} set aside, {row.rows} rows")
        if existing is None:
            spark.stop()
        return 0
    result = jobs[args.job](spark, args.data_dir)
    if args.format == "parquet":
        result.write.parquet(args.out)
    elif args.format == "tsv":
        write_tsv(result, args.out)
    else:
        write_jsonl(result, args.out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
