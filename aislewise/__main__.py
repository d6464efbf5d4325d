"""Run a job from the command line: ``python -m aislewise JOB INPUT OUTPUT [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from aislewise.functions.geo import Circle
from aislewise.plans.catalog import discover_jobs
from aislewise.session import build_session
from aislewise.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write the returned DataFrame to the ``result`` table, alongside its other output tables."""
    jobs = discover_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="aislewise",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "input", metavar="INPUT", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the job's tables"
    )
    parser.add_argument(
        "settings",
        metavar="NAME=VALUE",
        nargs="*",
        default=[],
        help="other arguments of the job",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_intermixed_args(argv)

    job = jobs[args.job]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    job_kwargs = {"output_dir": args.output} if "output_dir" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.settings):
        if name not in defaults:
            parser.error(
                f"{args.job} has no argument {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        job_kwargs[name] = _parse_as_default_type(defaults[name], raw_value)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    spark = build_session(args.local)
    OutputFolder(spark, args.output).table("result").replace(
        job(spark, args.input, **job_kwargs)
    )


def _parse_as_default_type(default: Any, raw_value: str) -> Any:
    if default is None or isinstance(default, str):
        return int(raw_value) if raw_value.isdigit() else raw_value
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    value = ast.literal_eval(raw_value)
    return (
        Circle(*map(float, value))
        if isinstance(default, Circle)
        else type(default)(value)
    )


if __name__ == "__main__":
    main()
