"""Run one job over a folder of Parquet tables from the command line.

    python -m letterpress list
    python -m letterpress mail_count /data/tables [--out /data/out/mail_count] [--show 20]

With ``--out`` the result is written as Parquet; otherwise the first rows
are shown. Output folders of jobs that write files are placed under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from letterpress import jobs


def available_jobs() -> dict:
    return {
        name[: -len("_job")]: getattr(jobs, name)
        for name in sorted(dir(jobs))
        if name.endswith("_job") and callable(getattr(jobs, name))
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m letterpress", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        for name, fn in known.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error("give a job from 'list' and the tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"letterpress-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
