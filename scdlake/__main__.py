"""Run one job by name: ``python -m scdlake <job> <root> [--out PATH]``, or
``spark-submit --py-files scdlake.zip scdlake/__main__.py <job> <root>``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.  ``python -m scdlake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scdlake.jobs import registry


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    p = argparse.ArgumentParser(prog="scdlake", description=__doc__)
    p.add_argument("job", nargs="?", choices=sorted(jobs))
    p.add_argument("root", nargs="?", help="folder with change_lines, cdc_log and ingest_runs")
    p.add_argument("--out", help="write the result here as Parquet (overwrite)")
    p.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not a.root:
        p.error("root is required")
    spark = SparkSession.builder.appName(f"scdlake-{a.job}").getOrCreate()
    df = jobs[a.job](spark, a.root)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
