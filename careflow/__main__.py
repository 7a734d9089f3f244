"""Run one job over a folder of tables from the command line.

    python -m careflow <job> <folder> [--out PATH] [--show N] [--master URL]
                                      [--checkpoint-dir DIR]

``<job>`` is a function of a module of ``careflow.plans`` taking (spark, folder). With ``--out`` the
result is written as Parquet (the path must not exist yet); otherwise the
first ``--show`` rows are printed. ``python -m careflow --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from careflow.plans import (feature_jobs, ingest_jobs, model_jobs, omop_jobs, refresh_jobs, research_jobs,
                            table_jobs)

MODULES = (table_jobs, ingest_jobs, refresh_jobs, model_jobs, omop_jobs, feature_jobs, research_jobs)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "base_dir"] and sig.return_annotation == "DataFrame":
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m careflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from pyspark.sql import SparkSession
    from careflow.session import build_session
    if args.master:
        spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    else:
        spark = SparkSession.builder.getOrCreate()
        if args.checkpoint_dir:
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
