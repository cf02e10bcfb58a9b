"""Run the daily lake refresh, or one named job.

    python -m brewlake daily --url "https://api/breweries?page={page}&per_page=200" --pages 40 --lake /lake
    python -m brewlake silver --lake /lake      # one layer alone; also bronze and gold
    python -m brewlake list
    python -m brewlake run gold_refresh --data /lake/input --out /lake/reports/gold
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brewlake.jobs import catalogue
from brewlake.session import size_shuffles


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="brewlake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="job parameter, e.g. day=2024-10-31, snapshot_id=..., top=5 (repeatable)",
    )
    layers = {
        "daily": "fetch, land, merge and publish gold under one lake root",
        "bronze": "only fetch and land a snapshot",
        "silver": "only merge landed snapshots that are pending into the history",
        "gold": "only recount the history",
    }
    for name, text in layers.items():
        layer = sub.add_parser(name, help=text)
        layer.add_argument("--lake", required=True, help="lake root holding bronze/, silver/ and gold/")
        if name in ("daily", "bronze"):
            layer.add_argument("--url", required=True, help="page URL with a {page} placeholder")
            layer.add_argument("--pages", required=True, type=int)
            layer.add_argument("--retry-delay", default="10", help="seconds between attempts at a failed page")
    args = parser.parse_args(argv)
    if args.cmd in layers:
        run_layer_command(args)
        return
    jobs = catalogue()
    if args.cmd == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    params = parse_params(args.param)
    spark = SparkSession.builder.appName(f"brewlake-{args.job}").getOrCreate()
    size_shuffles(spark, [args.data])
    jobs[args.job](spark, args.data, **params).write.mode("errorifexists").parquet(args.out)


def parse_params(items: list[str]) -> dict:
    """``name=value`` pairs; whole numbers become ints, ISO dates become dates."""
    import datetime as dt

    params = {}
    for item in items:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"parameter {item!r} is not NAME=VALUE")
        if value.lstrip("-").isdigit():
            params[name] = int(value)
        else:
            try:
                params[name] = dt.date.fromisoformat(value)
            except ValueError:
                params[name] = value
    return params


def run_layer_command(args) -> None:
    """Run one layer, or all three in order, on the lake; a failed layer ends the command with an error."""
    from brewlake.plans import daily
    from brewlake.sources.rest import register

    spark = SparkSession.builder.appName(f"brewlake-{args.cmd}").getOrCreate()
    size_shuffles(spark, [args.lake])
    lake = daily.lake_paths(args.lake)
    if args.cmd in ("daily", "bronze"):
        register(spark)
        reader = spark.read.format("rest_json").option("url", args.url).option("pages", args.pages)
        daily.run_bronze(spark, reader.option("retry_delay", args.retry_delay).load(), lake)
    if args.cmd in ("daily", "silver"):
        daily.run_silver(spark, lake)
    if args.cmd in ("daily", "gold"):
        daily.run_gold(spark, lake).show(truncate=False)


if __name__ == "__main__":
    main()
