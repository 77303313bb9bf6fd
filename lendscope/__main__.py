"""Run a job from the command line: ``python -m lendscope <job> <data_dir> [option=value ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from lendscope.catalog import Job, get_all_jobs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse command-line arguments, run the selected job, and show its result or write it as Parquet."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="lendscope", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        options = ", ".join(list(inspect.signature(job).parameters)[2:]) or "none"
        subparser.add_argument(
            "options",
            nargs="*",
            type=_parse_option,
            metavar="option=value",
            help=f"options: {options}",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result as Parquet into this new folder",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lendscope {args.job}").getOrCreate()
    result_df = jobs[args.job](spark, args.data_dir, **dict(args.options))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.rows)


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form option=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
