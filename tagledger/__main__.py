"""Run one job from the command line.

    python -m tagledger JOB FOLDER [--out PATH] [--master URL] [--show N] [--store PATH]

JOB is the name of a job function in ``tagledger.jobs`` (for example
``catalog_sync`` or ``question_tag_report``); FOLDER holds the landed pages and
the stored tables.  With ``--out`` the result is written as Parquet, otherwise
its first rows are printed.  The job ``daily_sync`` needs ``--store``, the
folder of the lasting catalog that each day's run adds to.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from tagledger.jobs import categories, history, landed, load, stored, streams
from tagledger.session import build_session

MODULES = (load, landed, stored, history, streams, categories)


def jobs() -> dict[str, Callable]:
    """Every public job function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder") and fn is not load.daily_sync:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="tagledger", description="Run a tagledger job.")
    parser.add_argument("job", choices=sorted([*registry, "daily_sync"]))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--store", help="folder of the lasting catalog, for daily_sync")
    args = parser.parse_args(argv)
    if (args.job == "daily_sync") != bool(args.store):
        parser.error("daily_sync and --store go together")
    spark = build_session(app_name=f"tagledger-{args.job}", master=args.master)
    if args.store:
        result = load.daily_sync(spark, args.folder, args.store, datetime.now(timezone.utc))
    else:
        result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
