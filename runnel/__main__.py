"""Run one job over a folder of tables and write its result.

    python -m runnel <job> --tables DIR --output DIR [--format parquet|json]
    python -m runnel <job> --tables DIR --output DIR --topic NAME
    python -m runnel --list

The output is written with Spark (one folder of files); nothing passes
through the driver. With ``--topic`` the messages in the job's ``value``
column are appended to the folder as keyless UTF-8 records of that topic.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from runnel.plans import compacted_topic, feed_reports, offset_table, run_history, topic_jobs, topic_reports
from runnel.sources.sinks import producer_records, write_folder


def jobs() -> dict:
    found = {}
    for module in (topic_jobs, topic_reports, feed_reports, offset_table, compacted_topic, run_history):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters.values())
            except (TypeError, ValueError):
                continue
            head = [p.name for p in params[:2]]
            rest_optional = all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
            if head == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runnel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--topic", help="append the messages as records of this topic")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a known job, --tables and --output")
    spark = SparkSession.builder.appName(f"runnel-{args.job}").getOrCreate()
    df = available[args.job](spark, args.tables)
    if args.topic:
        write_folder(producer_records(df, args.topic), args.output)
        return 0
    df.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
