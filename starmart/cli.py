"""Run a job from the command line: ``python -m starmart <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from starmart.catalog import JOBS, Jobs
from starmart.session import create_session

# Optional job parameters, exposed as CLI flags for the jobs that accept them.
_JOB_OPTIONS = {
    "output_dir": "folder of the job's tables (default: a new one under spark.checkpoint.dir)",
    "warehouse_dir": "answer from the warehouse in this folder instead of from staging",
    "every": "keep watching the stream at this interval, such as '1 minute'",
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job named in ``argv``, then print or save its result."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = create_session(f"starmart {args.job}")
    job_kwargs = {name: getattr(args, name) for name in _JOB_OPTIONS if name in args}
    result = jobs[args.job](spark, args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    if args.fail_if and not result.filter(args.fail_if).isEmpty():
        sys.exit(f"{args.job} has rows where {args.fail_if}")


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("data_dir", help="folder of the input tables")
        for option, help_text in _JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                command.add_argument(f"--{option.replace('_', '-')}", help=help_text)
        command.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        command.add_argument(
            "--rows", type=int, default=40, help="rows to print otherwise"
        )
        command.add_argument(
            "--fail-if", help="exit with an error if a row meets this condition"
        )
    return parser
