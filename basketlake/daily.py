"""Run the daily orders job on a lasting lake from the command line.

    python -m basketlake.daily LANDING_DIR LAKE_ROOT [--history PATH] [--json-documents]

Documents that landed since the last run on the same ``LAKE_ROOT`` are archived
and ingested, then zones and fact table are rebuilt from all raw lines.  Running
it again without new documents adds nothing.  ``--history`` names a Parquet
dataset of raw lines from before the lake, which is read where it lies.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from basketlake.plans.daily_run import daily_orders_run
from basketlake.plans.layout import LakeLayout
from basketlake.sources.lake import read_raw_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlake.daily", description=__doc__.splitlines()[0])
    parser.add_argument("landing_dir", help="folder where new documents land")
    parser.add_argument("lake_root", help="folder of the lake, the same for every run")
    parser.add_argument("--history", help="Parquet dataset of raw lines from before the lake")
    parser.add_argument("--json-documents", action="store_true", help="each landed file is one JSON document")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("basketlake-daily").getOrCreate()
    history = read_raw_table(spark, args.history) if args.history else None
    run = daily_orders_run(spark, args.landing_dir, LakeLayout(args.lake_root), history=history,
                           document_files=args.json_documents)
    print(f"documents={run.documents} failed={run.failed_documents} new_lines={run.new_lines} raw={run.raw_rows} "
          f"clean={run.clean_rows} rejected={run.rejected_rows} loaded={run.loaded_rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
