"""Run one job over the raw tables under a root folder.

    python -m courtline career_totals --root /data/raw --show 20
    python -m courtline player_game_log --root /data/raw --set name="Joar O'Darton"
    python -m courtline yesterday_game_manifest --root /data/raw --set run_date=2019-01-06
    python -m courtline build_box_scores --root s3a://bucket/raw --output s3a://bucket/out/box --format parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from courtline.jobs import JOBS


def _value(job, key: str, text: str):
    """Convert a ``--set`` value to the type of the job's default for that keyword."""
    params = inspect.signature(job).parameters
    if key not in params:
        raise SystemExit(f"{job.__name__} takes no parameter {key!r}; it takes {list(params)[2:]}")
    default = params[key].default
    if key.endswith("date"):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if key == "seasons":
        return [int(x) for x in text.split(",")]
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the raw tables")
    parser.add_argument("--output", help="where to write the result; without it the result is shown")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE",
                        help="a job parameter, such as name=..., run_date=YYYY-MM-DD, lag_days=3, k=10")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    params = {}
    for item in args.set:
        key, _, text = item.partition("=")
        params[key] = _value(job, key, text)
    spark = SparkSession.builder.appName(f"courtline-{args.job}").getOrCreate()
    result = job(spark, args.root, **params)
    if args.output:
        writer = result.write.mode("error")
        if "season" in result.columns:
            writer = writer.partitionBy("season")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
