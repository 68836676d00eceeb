"""Command line: keep a warehouse up to date and print reports.

    python -m starloom initial  --sources DIR --as-of 2024-12-24
    python -m starloom daily    --sources DIR --as-of 2024-12-31 [--late]
    python -m starloom rollback --sources DIR --as-of 2024-12-28
    python -m starloom compact  --sources DIR
    python -m starloom segments --sources DIR
    python -m starloom rebuild  --sources DIR --as-of 2024-12-31
    python -m starloom erase    --sources DIR --customers ALFKI BERGS
    python -m starloom report kpi_scorecard --sources DIR --as-of 2024-12-31

``daily`` loads every day since the last load. Warehouse state is kept under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from starloom.plans import jobs, operations
from starloom.session import build_session
from starloom.sources.store import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("command", choices=["initial", "daily", "rollback", "compact", "segments", "rebuild", "erase", "report"])
    parser.add_argument("report", nargs="?", help="job name for 'report'")
    parser.add_argument("--sources", required=True, help="folder with one <table>.parquet each")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date; today unless given")
    parser.add_argument("--late", action="store_true", help="also load rows that arrived after their day's load")
    parser.add_argument("--customers", nargs="+", default=[], help="ids of customers whose personal data to erase")
    parser.add_argument("--rows", type=int, default=50, help="rows of a table to print")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        given = {"as_of": args.as_of} if args.as_of else {}
        getattr(jobs, args.report)(spark, args.sources, **given).show(args.rows, truncate=False)
        return
    wh, as_of = Warehouse.for_sources(spark, args.sources), args.as_of or dt.date.today()
    if args.command == "segments":
        operations.refresh_segments(wh).show(args.rows, truncate=False)
        return
    state = {
        "initial": lambda: operations.first_load(wh, args.sources, as_of),
        "daily": lambda: operations.load_until(wh, args.sources, as_of, args.late),
        "rollback": lambda: operations.roll_back(wh, as_of),
        "compact": lambda: operations.compact(wh),
        "rebuild": lambda: operations.rebuild(wh, args.sources, as_of),
        "erase": lambda: operations.erase_customers(wh, args.customers),
    }[args.command]()
    print(f"the warehouse holds the load of {state.meta['as_of']} (run {state.run_id})")


if __name__ == "__main__":
    main()
