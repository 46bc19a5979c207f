"""Run one catalogue query from the command line and write its result as Parquet.

    python -m cinelytics QUERY BASE_DIR OUT [--master local[8]] [--checkpoint-dir DIR]
    python -m cinelytics --list

QUERY is the name of a function in ``cinelytics.jobs``; BASE_DIR holds the
catalogue tables as ``<name>.parquet``; the result is written as a new
version ``OUT/run=<run id>``, whose folder is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cinelytics import jobs
from cinelytics.session import build_session
from cinelytics.sources.versions import write_version


def available_queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinelytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if not (args.query and args.base_dir and args.out) or args.query not in queries:
        parser.print_help()
        return 2
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, conf=conf)
    print(write_version(queries[args.query](spark, args.base_dir), args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
