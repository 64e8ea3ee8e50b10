"""Command-line interface: ``python -m orderpulse JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from orderpulse.plans.registry import JOBS
from orderpulse.storage import scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show or save its result, and clean up its scratch folders."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("save")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"orderpulse {job_name}").getOrCreate()
    )
    try:
        result = JOBS[job_name](spark, data_dir, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=False)
    finally:
        scratch.cleanup_scratch_folders(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="orderpulse", description="Order, kitchen and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_get_option_kwargs(param.annotation)
            )
    return parser


def _get_option_kwargs(annotation: Any) -> dict[str, Any]:
    option_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if option_type is bool:
        return {"action": "store_true"}
    converters: dict[Any, tuple[Callable[[str], Any], str]] = {
        str: (str, "TEXT"),
        int: (int, "N"),
        float: (float, "X"),
        datetime: (_parse_timestamp, "ISO_TIME|now"),
        timedelta: (_parse_duration, "SECONDS"),
    }
    converter, metavar = converters.get(option_type, (json.loads, "JSON"))
    return {"type": converter, "metavar": metavar}


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _parse_duration(text: str) -> timedelta:
    return timedelta(seconds=float(text))
