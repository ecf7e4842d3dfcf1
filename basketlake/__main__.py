"""Run one job over a folder of tables from the command line.

    spark-submit --py-files basketlake.zip -m basketlake JOB TABLES_DIR [--out PATH] [--show N]
    python -m basketlake JOB TABLES_DIR [--out PATH] [--show N]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory, ``spark.checkpoint.dir`` and ``spark.basketlake.lakeRoot`` are taken
from the submit configuration.  With ``--out`` the result is written as
Parquet (replacing that folder); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from basketlake import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="basketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"basketlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
