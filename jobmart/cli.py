"""Command-line interface: ``python -m jobmart <job> [options]``, with options derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmart.errors import JobmartError
from jobmart.jobs import JOBS, STRICT_JOBS
from jobmart.operators.checks import FAILING_STATUSES, Check, parse_checks_json
from jobmart.session import build_session
from jobmart.streaming.runner import Pace

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_CANNOT_RUN = 1
EXIT_BAD_DATA = 2


def checks_file(path: str) -> list[Check]:
    """Load data quality checks from a local JSON file."""
    try:
        return parse_checks_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read checks from {path}: {error!r}"
        ) from error


_OPTIONS = {
    "source": {"help": "folder to read tables from"},
    "target": {"help": "folder to store tables in; without it the job is a dry run"},
    "csv_path": {"help": "CSV file, folder or glob pattern"},
    "archive": {"help": "folder to store archived rows in"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "time before which postings are old, such as 2023-07-01",
    },
    "max_points": {
        "type": int,
        "help": "percentage points by which a share may change",
    },
    "models": {"help": "folder that a learning job was given as its target"},
    "checks": {"type": checks_file, "help": "JSON file that lists the checks"},
    "min_rows": {"type": int, "help": "least number of rows that a table must have"},
    "limit": {"type": int, "help": "length of each ranking"},
    "segments": {"type": int, "help": "number of segments"},
    "wanted": {"nargs": "+", "help": "skills that a posting must all ask for"},
}


class _ArgumentParser(argparse.ArgumentParser):
    """Parser that exits with 1 on usage errors, since argparse's default of 2 would look like a failed check."""

    def error(self, message: str) -> NoReturn:
        self.exit(
            EXIT_CANNOT_RUN, f"{self.format_usage()}{self.prog}: error: {message}\n"
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 2 if data was rejected or failed a check, and 1 if the job could not run."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    rows_to_show = options.pop("show")
    output_path = options.pop("output")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)
    # Published tables must outlive the session, so jobs with a target use the Hive metastore. Dry runs do not.
    catalog_conf = (
        {"spark.sql.catalogImplementation": "hive"} if options.get("target") else {}
    )
    try:
        result = job(build_session(settings=catalog_conf), **options)
    except JobmartError as error:
        log.error("%s", error)
        return EXIT_CANNOT_RUN

    if output_path:
        result.write.parquet(output_path)
        result = result.sparkSession.read.schema(result.schema).parquet(output_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=120)
    return EXIT_BAD_DATA if _has_failed_checks(job, result) else EXIT_OK


def _has_failed_checks(job: Callable, result: DataFrame) -> bool:
    if job in STRICT_JOBS:
        return not result.isEmpty()
    return (
        "status" in result.columns
        and not result.where(col("status").isin(*FAILING_STATUSES)).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="jobmart", description="Load, check and analyse scraped job postings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=25, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take in one batch"
        )
        parser.add_argument(
            "--every",
            help="keep running and look for files this often, such as '1 minute'",
        )
    elif parameter.name in _OPTIONS:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is inspect.Parameter.empty,
            default=argparse.SUPPRESS,
            **_OPTIONS[parameter.name],
        )
