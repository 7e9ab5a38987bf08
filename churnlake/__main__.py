"""Command line: run a full refresh into a warehouse, or print one report.

    python -m churnlake refresh DATA_DIR WAREHOUSE [--policy fail|drop|keep]
    python -m churnlake report NAME DATA_DIR
    spark-submit --py-files churnlake.zip churnlake/__main__.py refresh ...

The session comes from spark-submit's settings (or a local one when run
with plain Python); a warehouse passed again resumes without loading any
file twice.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from churnlake.plans import landing, medallion, reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load awaiting extracts, rebuild silver and gold")
    refresh.add_argument("data_dir")
    refresh.add_argument("warehouse")
    refresh.add_argument("--policy", choices=["fail", "drop", "keep"], default="fail")
    report = sub.add_parser("report", help="print one report over a data folder")
    report.add_argument("name")
    report.add_argument("data_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("churnlake").getOrCreate()
    if args.command == "refresh":
        for stage, table, rows, passed in medallion.refresh(spark, args.data_dir, args.warehouse, args.policy):
            print(json.dumps({"stage": stage, "table": table, "rows": rows, "passed": passed}))
    else:
        job = getattr(reports, args.name, None) or getattr(landing, args.name, None)
        if job is None:
            raise SystemExit(f"unknown report {args.name}")
        job(spark, args.data_dir).show(50, truncate=False)


if __name__ == "__main__":
    main()
