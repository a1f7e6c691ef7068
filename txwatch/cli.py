"""Command line for the scheduled jobs.

    python -m txwatch score DATA_DIR OUTPUT_DIR
    python -m txwatch run JOB DATA_DIR [--out FOLDER] [--show N]

``score`` runs the start-up scoring job (features, model fit or reuse,
profiles, synced ratings). ``run`` runs any job of ``txwatch.plans`` by name
with its defaults and either writes the result as Parquet or prints rows.
The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from txwatch.plans import ingestion, investigation, modeling, profiling, reporting
from txwatch.sources.store import TableStore

MODULES = (profiling, investigation, ingestion, modeling, reporting)


def job(name: str):
    """The job function called ``name`` in the plans modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txwatch", description="Transaction-monitoring jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    score = sub.add_parser("score", help="score the ledger and write profiles, ratings and the model")
    score.add_argument("data_dir")
    score.add_argument("output_dir")
    run = sub.add_parser("run", help="run one job with its defaults")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("txwatch").getOrCreate()
    if args.command == "score":
        profiles = modeling.score_ledger_profiles(spark, args.data_dir, TableStore(spark, args.output_dir))
        print(f"scored {profiles.count()} customers into {args.output_dir}")
        return 0
    result = job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0
