"""Command line for schedulers.

    python -m ovenflow refresh --sources /data/raw --root /lake/prod --prefix prod_
    python -m ovenflow rebuild --sources /data/raw --root /lake/prod --prefix prod_ silver.customers

``refresh`` drains new source rows through all layers and stops; with table names, only
through these and what they are built from. ``rebuild`` replays the named tables (all
fifteen when none are named) from scratch. Both print the rows
written per table and exit non-zero on failure.
"""

from __future__ import annotations

import argparse
import sys

from ovenflow.session import build_session
from ovenflow.sources.raw import sources_in
from ovenflow.sources.tables import Target
from ovenflow.streaming.refresh import refresh, refresh_full


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ovenflow")
    parser.add_argument("command", choices=("refresh", "rebuild"))
    parser.add_argument("tables", nargs="*", help="layer.table names to refresh or rebuild")
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet per source")
    parser.add_argument("--root", required=True, help="storage root of the environment")
    parser.add_argument("--prefix", default="", help="database name prefix of the environment")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_intermixed_args(argv)

    spark = build_session("ovenflow-" + args.command)
    sources = sources_in(args.sources)
    target = Target(args.root.rstrip("/"), args.prefix)
    options = {"max_files_per_trigger": args.max_files_per_trigger} if args.max_files_per_trigger else {}
    run = refresh if args.command == "refresh" else refresh_full
    result = run(spark, sources, target, tables=args.tables or None, **options)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
