"""Command line: run a job or any query function over a folder of input tables.

    python -m playmart import-json --files DIR --output DIR
    python -m playmart lake --files DIR --output DIR
    python -m playmart warehouse --input DIR --database NAME
    python -m playmart refresh --input DIR --database NAME --root DIR [--ds 2024-01-03]
    python -m playmart query-tables --csv DIR --database NAME --extract DIR
    python -m playmart incremental --input DIR --database NAME --root DIR --batch-id ID
    python -m playmart stage --input DIR --database NAME --root DIR
    python -m playmart run playmart.plans.reports:top_songs_per_week --input DIR --output DIR

Spark settings (master, checkpoint folder, ...) come from spark-submit or
the environment; the session adds the options the jobs rely on.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from playmart.session import build_session


def _query(path: str):
    module, _, name = path.partition(":")
    if not name:
        raise SystemExit("give the query as package.module:function")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmart")
    sub = parser.add_subparsers(dest="command", required=True)
    raw = sub.add_parser("import-json", help="log_data and song_data folders -> input tables")
    raw.add_argument("--files", required=True)
    raw.add_argument("--output", required=True)
    lake = sub.add_parser("lake", help="write the five lake datasets")
    origin = lake.add_mutually_exclusive_group(required=True)
    origin.add_argument("--files", help="folder with log_data and song_data")
    origin.add_argument("--input", help="folder of input tables")
    lake.add_argument("--output", required=True)
    lake.add_argument("--local", action="store_true", help="no dedup, no partitioning")
    wh = sub.add_parser("warehouse", help="stage raw inputs, then append the star schema")
    wh.add_argument("--input", required=True)
    wh.add_argument("--database", required=True)
    wh.add_argument("--keep", action="store_true", help="append without dropping tables")
    ref = sub.add_parser("refresh", help="replace the star schema and run quality rules")
    ref.add_argument("--input", required=True)
    ref.add_argument("--database", required=True)
    ref.add_argument("--root", required=True, help="folder for table versions")
    ref.add_argument("--ds", help="execution day; stage only that day's log files")
    qt = sub.add_parser("query-tables", help="CSV exports -> extract and keyed lookup tables")
    source = qt.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder of daily CSV exports")
    source.add_argument("--input", help="folder of input tables")
    qt.add_argument("--database", required=True)
    qt.add_argument("--extract", required=True)
    inc = sub.add_parser("incremental", help="merge a batch into an existing star schema")
    inc.add_argument("--input", required=True)
    inc.add_argument("--database", required=True)
    inc.add_argument("--root", required=True)
    inc.add_argument("--batch-id", required=True,
                     help="names this batch; running a batch again replaces its own plays only")
    st = sub.add_parser("stage", help="validate raw log lines, stage good ones, quarantine bad")
    st.add_argument("--input", required=True)
    st.add_argument("--database", required=True)
    st.add_argument("--root", required=True)
    run = sub.add_parser("run", help="run one query function and write its result")
    run.add_argument("query")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"playmart-{args.command}")
    from playmart.plans import incremental, ingest, jobs, lookup_tables, raw_files
    from playmart.sources import tables

    if args.command == "import-json":
        raw_files.import_json_tree(spark, args.files, args.output)
    elif args.command == "lake" and args.files:
        if args.local:
            parser.error("--local needs --input")
        jobs.build_lake_from_files(spark, args.files, args.output)
    elif args.command == "lake":
        build = jobs.build_lake_local if args.local else jobs.build_lake
        build(spark, args.input, args.output)
    elif args.command == "warehouse":
        jobs.load_warehouse(spark, tables.log_lines(spark, args.input),
                            tables.json_paths(spark, args.input),
                            tables.song_files(spark, args.input), args.database,
                            reset=not args.keep)
    elif args.command == "refresh":
        template, params = jobs.hourly_params(args.ds) if args.ds else (None, None)
        jobs.hourly_refresh(spark, tables.log_lines(spark, args.input),
                            tables.json_paths(spark, args.input),
                            tables.song_files(spark, args.input),
                            tables.quality_rules(spark, args.input), args.database, args.root,
                            params=params, template=template)
    elif args.command == "query-tables" and args.csv:
        lookup_tables.load_query_tables(spark, args.csv, args.database, args.extract)
    elif args.command == "query-tables":
        lookup_tables.build_query_tables(tables.csv_events(spark, args.input), args.database,
                                         args.extract)
    elif args.command == "incremental":
        incremental.merge_batch(spark, tables.log_events(spark, args.input),
                                tables.song_records(spark, args.input), args.database, args.root,
                                args.batch_id)
    elif args.command == "stage":
        ingest.validate_and_stage(spark, tables.log_lines(spark, args.input),
                                  tables.json_paths(spark, args.input), args.database,
                                  args.root).show()
    elif args.command == "run":
        _query(args.query)(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
