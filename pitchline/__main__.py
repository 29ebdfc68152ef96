"""Run one job over a data folder: ``python -m pitchline JOB ROOT [--out PATH] [--show N]``.

Jobs are the functions of ``pitchline.plans`` and ``pitchline.streaming``
that take ``(spark, root)``. With ``--out`` the result is written as
Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pitchline.plans import checks, feeds, ingest, league, publish, quality, repos
from pitchline.session import build_session
from pitchline.streaming import jobs as streams


def job_table() -> dict:
    out = {}
    for module in (league, quality, ingest, repos, feeds, publish, streams, checks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="pitchline", description="Run one league data job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None,
                        help="Spark master; by default the launcher's (spark-submit) or local")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None)
    result = jobs[args.job](spark, args.root)
    if result is None:
        print(f"{args.job}: passed")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
