"""Run a job from the command line: ``python -m airside <job> --data <folder>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path
from typing import Any

from airside.jobs import JOBS
from airside.session import build_session
from airside.sources.buckets import BucketSpec
from airside.sources.database import Database
from airside.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:27}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return
    if args.data is None:
        parser.error("--data is required to run a job")

    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters.keys()
    parameters = dict(args.set)
    if unknown := parameters.keys() - accepted:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    spark = build_session(args.master)
    database = None
    if args.jdbc_url:
        options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        database = Database(spark, args.jdbc_url, options)
    root = args.warehouse or Warehouse.scratch(spark).root
    warehouse = Warehouse(
        spark, root, database, dict(args.buckets), dict(args.max_loss)
    )
    context = {"warehouse": warehouse, "database": database, "run_id": args.run_id}
    parameters |= {
        name: value for name, value in context.items() if value and name in accepted
    }

    result = job(spark, args.data, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _parse_parameter(setting: str) -> tuple[str, Any]:
    """Parse ``name=value``, trying the value as JSON, then an ISO date, then a plain string."""
    name, raw_value = setting.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


def _parse_buckets(setting: str) -> tuple[str, BucketSpec]:
    """Parse ``table=count:key,key``."""
    table, spec = setting.split("=", 1)
    num_buckets, keys = spec.split(":", 1)
    return table, BucketSpec(keys.split(","), int(num_buckets))


def _parse_max_loss(setting: str) -> tuple[str, float]:
    """Parse ``table=share``, where the share is a fraction from 0 to 1."""
    table, fraction = setting.split("=", 1)
    if not 0 <= float(fraction) <= 1:
        raise ValueError(fraction)
    return table, float(fraction)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airside", description="Run a warehouse job.")
    parser.add_argument(
        "job", nargs="?", choices=JOBS, metavar="job", help="omit to list the jobs"
    )
    parser.add_argument("--data", help="landing folder with the raw tables")
    parser.add_argument(
        "--warehouse", help="folder for tables, snapshots and rejected rows"
    )
    parser.add_argument(
        "--output", help="new folder to save the result in, instead of showing it"
    )
    parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as limit=600, since=2021-07-01 or years=[2020,2021]",
    )
    parser.add_argument(
        "--buckets",
        type=_parse_buckets,
        action="append",
        default=[],
        metavar="TABLE=COUNT:KEYS",
        help="write a table in buckets for later joins, such as covid=512:country,case_date",
    )
    parser.add_argument(
        "--max-loss",
        type=_parse_max_loss,
        action="append",
        default=[],
        metavar="TABLE=SHARE",
        help="fail rather than let a table lose more of its rows or values, such as covid=0.05",
    )
    parser.add_argument(
        "--run-id", help="name of a multi-step run, to resume it after a failure"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--jdbc-url", help="SQL database that also receives the replaced tables"
    )
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    return parser


if __name__ == "__main__":
    main()
