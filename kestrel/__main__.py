"""Run one job from the command line.

    python -m kestrel <module>.<job> <tables_dir> [--out PATH] [--show N]

``<module>.<job>`` names a function of ``kestrel.plans``, for example
``sales.annual_sales`` or ``weblog.cdn_top_ips``; ``tables_dir`` holds one
``<table>.parquet`` per input table. The result is written as Parquet to
``--out`` (which must not exist yet) or, without it, its first rows are printed.
``python -m kestrel --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("sales", "weblog", "text", "people", "routing", "topics", "streams")


def available_jobs() -> list[str]:
    """``module.function`` names of every job taking ``(spark, tables_dir)``."""
    names = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"kestrel.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                names.append(f"{module_name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description="Run one kestrel job.")
    parser.add_argument("job", nargs="?", help="module.function of kestrel.plans, e.g. sales.annual_sales")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the available jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(available_jobs()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("job and tables_dir are required")
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    module_name, fn_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"kestrel.plans.{module_name}"), fn_name)
    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
