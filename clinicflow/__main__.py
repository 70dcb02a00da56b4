"""Run one job from the command line.

    python -m clinicflow JOB TABLES_DIR [--output PATH] [--store PATH] [--show N]

JOB is a job name such as ``full_refresh`` or ``entity_kpis`` (see ``clinicflow.jobs``).
With ``--output`` the result is written there as Parquet; otherwise the first rows are
printed. Session settings come from ``spark-submit`` or the environment; the recommended
ones are in ``clinicflow.cluster``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clinicflow import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinicflow", description="Run a hospital analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per hospital table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--store", help="keep bronze, silver, gold and the run history in this shared folder across runs")
    parser.add_argument("--strict", action="store_true", help="full_refresh: stop when typing would lose any text")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clinicflow-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if args.store:
        spark.conf.set(jobs.STORE_SETTING, args.store)
    if args.strict:
        spark.conf.set(jobs.STRICT_SETTING, "true")
    result = getattr(jobs, f"{args.job}_job")(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
