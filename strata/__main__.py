"""Run one warehouse job from the command line.

    python -m strata JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name (for example ``fact_sales`` or ``refresh_warehouse``); SOURCE_DIR holds
the input tables as ``<table>.parquet``. With ``--out`` the result is written as Parquet
(the folder must not exist yet); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.jobs import gold, incremental, loads, quality, silver, streams

MODULES = (silver, gold, quality, loads, incremental, streams)


def job_table() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    from strata.session import build_session
    spark = build_session(f"strata-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
