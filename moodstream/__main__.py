"""Run one named job: ``python -m moodstream JOB TABLES_DIR [--out FOLDER]``.

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet into a new folder. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from moodstream.plans import labelled, messages, models, posts, reports, streams

MODULES = (posts, labelled, messages, reports, streams, models)


def jobs() -> dict:
    """Every function of the plan modules taking ``(spark, tables_dir)``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame)):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    from moodstream.session import build_session
    spark = build_session(args.master, app_name=f"moodstream-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
