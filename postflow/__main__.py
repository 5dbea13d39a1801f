"""Run one job from the command line and store or show its result.

    python -m postflow clean_landed_prefix /data/tables --param prefix=2025-03-1 --out /data/out/cleaned
    python -m postflow preview_serving /data/tables --show

``--param name=value`` sets a job parameter (numbers are read as numbers);
``--out`` writes the result as Parquet to a new folder, ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from postflow import queries


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m postflow", description="Run one postflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print this many rows")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"postflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=60)


if __name__ == "__main__":
    main()
