"""Command-line runner: ``python -m starloom JOB SOURCE_DIR [--out PATH]``.

Runs one job from ``starloom.jobs`` over the feeds in SOURCE_DIR and either
writes the result as Parquet to PATH or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from starloom import jobs
from starloom.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding <feed>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--format", choices=["parquet", "csv"], help="format of the feed files, for loads")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    job, options = registry[args.job], {}
    if args.format:
        if "fmt" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --format")
        options["fmt"] = args.format
    spark = build_session(args.master)
    result = job(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
