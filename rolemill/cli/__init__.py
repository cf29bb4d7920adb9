"""Command-line interface, run as `python -m rolemill <job> ...` or through spark-submit.

Jobs write to the warehouse given by `--target` and print their report as JSON.
"""

import argparse
import dataclasses
import json
import logging
from collections.abc import Sequence

from rolemill.cli import jobs, streams
from rolemill.cli.options import RunContext
from rolemill.operators.cells import CellConvergenceError
from rolemill.plans.curate import EmptyInputError
from rolemill.plans.index import WrongModelError
from rolemill.schemas import SchemaMismatchError
from rolemill.session import build_session
from rolemill.sources.exports import NotAnExportError
from rolemill.sources.tables import MissingTableError
from rolemill.sources.warehouse import ConcurrentWriteError

# Errors with self-explanatory messages, reported without a stack trace.
_USER_ERRORS = (
    ConcurrentWriteError,
    EmptyInputError,
    MissingTableError,
    NotAnExportError,
    SchemaMismatchError,
    CellConvergenceError,
    WrongModelError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rolemill").setLevel(logging.INFO)
    try:
        report = options.job(RunContext(build_session(master=options.master), options))
    except _USER_ERRORS as error:
        raise SystemExit(f"rolemill: {error}") from error
    if report is not None:
        print(json.dumps(report, default=dataclasses.asdict))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rolemill", description="Curate, match and track job adverts."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (vars(jobs) | vars(streams)).items():
        if callable(job) and hasattr(job, "options"):
            help_text = job.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            )
            subparser.set_defaults(job=job)
            for option_name, kwargs in job.options.items():
                subparser.add_argument(option_name, **kwargs)
    return parser
