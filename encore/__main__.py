"""Command line: run a full refresh, a report or a stream over a landing folder.

    python -m encore refresh LANDING WAREHOUSE [--no-rankings]
    python -m encore report NAME LANDING OUTPUT
    python -m encore history-report NAME WAREHOUSE OUTPUT
    python -m encore stream NAME LANDING WAREHOUSE

``refresh`` maintains the nine built tables in WAREHOUSE and prints their row
counts; ``report`` writes one read-only report (a function of
``encore.plans.reports``) as Parquet to OUTPUT; ``history-report`` runs one of
the history analytics of ``encore.operators.listening`` over the history stored
in WAREHOUSE; ``stream`` runs one stream job
(``history``, ``daily_listening``, ``quarantine``, ``snapshots``, ``rankings`` or
``genre_enrichment``) over what has landed, with its checkpoint in WAREHOUSE.
"""

from __future__ import annotations

import argparse
import sys

from encore.operators import listening
from encore.plans import reports
from encore.plans.refresh import Refresh
from encore.session import build_session
from encore.sources.tables import TableStore
from encore.streaming import streams


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("landing")
    r.add_argument("warehouse")
    r.add_argument("--no-rankings", action="store_true")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("landing")
    p.add_argument("output")
    h = sub.add_parser("history-report")
    h.add_argument("name")
    h.add_argument("warehouse")
    h.add_argument("output")
    s = sub.add_parser("stream")
    s.add_argument("name")
    s.add_argument("landing")
    s.add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "refresh":
        counts = Refresh(spark, args.landing, TableStore(spark, args.warehouse)).run(
            refresh_rankings=not args.no_rankings)
        counts.show(truncate=False)
    elif args.command == "report":
        job = getattr(reports, args.name, None)
        if job is None:
            parser.error(f"unknown report {args.name}")
        job(spark, args.landing).write.mode("errorifexists").parquet(args.output)
    elif args.command == "history-report":
        job = getattr(listening, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown history report {args.name}")
        history = TableStore(spark, args.warehouse).read("listening_history")
        job(history).write.mode("errorifexists").parquet(args.output)
    else:
        job = getattr(streams, f"stream_{args.name}", None)
        if job is None:
            parser.error(f"unknown stream {args.name}")
        store = TableStore(spark, args.warehouse)
        job(spark, args.landing, store=store, checkpoint=f"{args.warehouse}/_checkpoints")
    return 0


if __name__ == "__main__":
    sys.exit(main())
