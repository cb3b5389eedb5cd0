"""Run a packaged job from the command line.

    python -m masquerade releases.persons_release /data/tables --output /data/out/persons_release --key-env RELEASE_KEY
    spark-submit --py-files masquerade.zip masquerade/__main__.py analytics.site_charge_bands /data/tables --show 20 --key-env RELEASE_KEY

JOB names a function in ``masquerade.jobs`` as ``module.function``; it is
called with the session and the base folder holding ``<table>.parquet``.
The result is written as Parquet to ``--output`` (which must not exist) or
printed with ``--show``.  Jobs that take a key need ``--key-env NAME``, which
passes the one held in that environment variable, or ``--trial-key`` for the
published trial key, under which anyone can compute the pseudonyms.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit("JOB must be module.function, for example releases.persons_release")
    module = importlib.import_module(f"masquerade.jobs.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"no job {function_name!r} in masquerade.jobs.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="masquerade", description="Run a packaged de-identification job.")
    parser.add_argument("job", help="module.function under masquerade.jobs")
    parser.add_argument("base_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--key-env", help="environment variable holding the de-identification key")
    parser.add_argument("--trial-key", action="store_true", help="use the published trial key; never for real data")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    options = {}
    if args.key_env:
        if "key" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no key")
        key = os.environ.get(args.key_env)
        if not key:
            raise SystemExit(f"environment variable {args.key_env} is not set")
        options["key"] = key
    elif "key" in inspect.signature(job).parameters and not args.trial_key:
        raise SystemExit(f"{args.job} needs a key: name its environment variable with --key-env")
    spark = SparkSession.builder.appName(f"masquerade {args.job}").getOrCreate()
    result = job(spark, args.base_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
