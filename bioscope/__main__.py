"""Command line: run one job over a release and write or show its result.

    python -m bioscope list
    python -m bioscope build_molecules /data/release --out /data/out/molecules
    python -m bioscope paper_title_word_cloud /data/release --show 50

The session comes from ``spark-submit`` or the environment; jobs that write
need ``spark.checkpoint.dir`` to name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bioscope import jobs, session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bioscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("release", nargs="?", help="folder holding the release tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in known or not args.release:
        parser.error(f"unknown job {args.job!r} or missing release; try 'list'")
    builder = SparkSession.builder.appName(f"bioscope-{args.job}")
    builder = builder.config("spark.ui.enabled", "true" if args.ui else "false")
    spark = session.configure(builder.getOrCreate())
    df = known[args.job](spark, args.release)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
