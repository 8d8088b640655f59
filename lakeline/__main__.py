"""Run a lakeline job from the command line.

    python -m lakeline JOB TABLES_DIR [--out PATH] [--master URL] [--show N]

JOB is one of the jobs listed by ``python -m lakeline --list``. The result
is written as Parquet to ``--out`` when given, otherwise its first rows are
printed.
"""

from __future__ import annotations

import argparse
import sys

from lakeline.plans import analytics, ingestion, ml, published, streams, warehouse

MODULES = (warehouse, analytics, ingestion, ml, published, streams)


def jobs() -> dict:
    """Every public job of the plan modules that maps (spark, tables_dir) to a DataFrame."""
    import inspect
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and \
                    str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m lakeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from lakeline.session import build_session
    spark = build_session(f"lakeline-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
