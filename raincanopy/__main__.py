"""Run one job from the command line.

    python -m raincanopy tree_water_layer /data/tables --as-of "2024-01-31 00:01" --out /data/out/layer

The job reads the Parquet tables in the given folder; its result is written
as Parquet to ``--out`` when given, otherwise its row count is printed.
``python -m raincanopy --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from raincanopy.plans import archives, grid, layer, rain, regions, streams, tiles, trees, weather


def jobs() -> dict:
    """Every job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in (archives, grid, layer, rain, regions, streams, tiles, trees, weather):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is p.empty for p in params[2:]) or name in ("build_layer", "read_stream"):
                continue
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="raincanopy", description="Run a raincanopy job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet table per input")
    parser.add_argument("--as-of", help="zoneless run time, e.g. '2024-01-31 00:01'")
    parser.add_argument("--rain-days", type=int, help="length of the rain window in days (default 30)")
    parser.add_argument("--state-dir", help="folder where nightly runs publish their tables and find those of the last run")
    parser.add_argument("--archive-url", help="base address of the radar archives (default: the public one)")
    parser.add_argument("--archive-dir", help="folder where archive_landing puts the downloaded archives")
    parser.add_argument("--master", default=None, help="Spark master; default: the one spark-submit gives")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.appName(f"raincanopy-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.as_of:
        spark.conf.set("raincanopy.asOf", args.as_of)
    if args.state_dir:
        spark.conf.set("raincanopy.stateDir", args.state_dir)
    if args.archive_url:
        spark.conf.set("raincanopy.archiveUrl", args.archive_url)
    if args.archive_dir:
        spark.conf.set("raincanopy.archiveDir", args.archive_dir)
    if args.rain_days:
        spark.conf.set("raincanopy.rainDays", str(args.rain_days))
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
