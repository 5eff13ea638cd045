"""Run one job over a folder of input tables.

    python -m fanline JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name (for example ``destination_row_counts`` or
``tagged_fanout_ingest``); the result is written as Parquet to ``--out`` or
its first rows are shown.  Tables, checkpoints and scratch data go to the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fanline.jobs import catalog, ingest, landed, messages, streams, traffic

MODULES = (ingest, streams, messages, landed, traffic, catalog)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fanline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"fanline {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
