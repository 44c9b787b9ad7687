"""Command line: ``spark-submit --py-files clicktrail.zip clicktrail/__main__.py <command> ...``
(or ``python -m clicktrail <command> ...`` locally).

Commands:
  build     write events_fct, sessions_fct and users_dim from raw exports
  refresh   incremental run against tables written by ``build``
  check     declared tests and freshness of the raw sources, key tests on the stored tables
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from clicktrail.config import DEFAULT_CONFIG, load_config
from clicktrail.plans.build import build_all, build_catalog_tables
from clicktrail.plans.jobs import all_checks, source_freshness
from clicktrail.plans.refresh import refresh_tables
from clicktrail.session import get_session
from clicktrail.sources.conform import catalog_sources, load_sources
from clicktrail.sources.store import TableStore


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="clicktrail", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "refresh", "check"):
        c = sub.add_parser(name)
        raw = c.add_mutually_exclusive_group(required=True)
        raw.add_argument("--source", help="folder holding one Parquet table per raw source")
        raw.add_argument("--source-schema", help="catalog schema holding one table per raw source")
        stored = c.add_mutually_exclusive_group(required=True)
        stored.add_argument("--target", help="folder of the stored tables")
        if name == "build":
            stored.add_argument("--target-schema", help="catalog schema of the stored tables; needs --source-schema")
        if name != "check":
            c.add_argument("--config", help="JSON file with the funnel, limits and mode (see clicktrail.config.load_config)")
            c.add_argument("--mode", choices=["derived", "native"], help="overrides the configuration")
            c.add_argument("--until", choices=["end", "look_forward"], help="overrides the configuration")
        else:
            c.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now(UTC).replace(tzinfo=None),
                           help="time at which to judge freshness, in the exports' zone (default: now, UTC)")
        if name == "refresh":
            c.add_argument("--lookback-minutes", type=float, default=0.0)
    args = p.parse_args(argv)
    if getattr(args, "target_schema", None) and not args.source_schema:
        p.error("--target-schema needs --source-schema")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    cfg = DEFAULT_CONFIG
    if args.command != "check":
        cfg = load_config(args.config) if args.config else cfg
        cfg = replace(cfg, mode=args.mode or cfg.mode, until=args.until or cfg.until)
    spark = get_session(f"clicktrail-{args.command}")
    if getattr(args, "target_schema", None):
        build_catalog_tables(spark, args.source_schema, args.target_schema, cfg)
        return
    sources = load_sources(spark, args.source) if args.source else catalog_sources(spark, args.source_schema, cfg.funnel)
    store = TableStore(spark, args.target)
    if args.command == "check":
        all_checks(sources, store, args.as_of).show(100, truncate=False)
        source_freshness(sources, args.as_of).show(truncate=False)
        return
    if args.command == "build":
        build_all(sources, store, cfg).show()
    else:
        refresh_tables(sources, store, cfg, lookback=timedelta(minutes=args.lookback_minutes)).show()


if __name__ == "__main__":
    main()
