"""Run one named entry point: ``python -m latewing <name> <tables_dir> [--show N] [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing earlier output). Under ``spark-submit`` the cluster's
master and settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from latewing.plans import catalog, upkeep


def entry_points() -> dict:
    return {
        name: fn
        for module in (catalog, upkeep)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == module.__name__
    }


def main(argv: list[str] | None = None) -> int:
    points = entry_points()
    parser = argparse.ArgumentParser(prog="latewing", description="Run a latewing entry point.")
    parser.add_argument("name", choices=sorted(points))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    from latewing.session import build_session

    spark = build_session()
    df = points[args.name](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
