"""Build a CLI from job functions, using their docstrings as help text."""

import argparse
import inspect
import textwrap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tableferry.session import start_session
from tableferry.storage import scratch_tidied

Job = Callable[..., DataFrame]

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


@dataclass(frozen=True)
class JobCommand:
    """A CLI with one subcommand per `job(spark, data_dir)`, grouped by `topics` in the help."""

    name: str
    description: str
    topics: Mapping[str, Sequence[Job]]

    @property
    def jobs(self) -> dict[str, Job]:
        return {job.__name__: job for job in chain.from_iterable(self.topics.values())}

    def run(
        self, argv: Sequence[str] | None = None, spark: SparkSession | None = None
    ) -> None:
        """Run the selected job, write or show its result, and clean up scratch data."""
        options = vars(self._parser().parse_args(argv))
        job_name = options.pop("job")
        output_path = options.pop("output")
        with scratch_tidied():
            result_df = self.jobs[job_name](spark or start_session(job_name), **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show()

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self.name,
            description=self.description,
            epilog=self._overview(),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparsers = parser.add_subparsers(
            dest="job",
            required=True,
            metavar="job",
            help="one of those below; each has a --help",
        )
        for name, job in self.jobs.items():
            _add_arguments(
                subparsers.add_parser(name, description=inspect.getdoc(job)), job
            )
        return parser

    def _overview(self) -> str:
        lines = []
        for heading, jobs in self.topics.items():
            lines += ["", _format_summary(heading, indent="")]
            for job in jobs:
                lines += [
                    f"  {job.__name__}",
                    _format_summary(job.__doc__, indent="      "),
                ]
        return "\n".join(lines)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments, plus an option per job parameter with a supported default type."""
    parser.add_argument(
        "data_dir", help="the folder that holds each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parse := _PARSERS.get(type(parameter.default)):
            parser.add_argument(
                f"--{name}",
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )


def _format_summary(text: str | None, indent: str) -> str:
    first_line = (text or "").partition("\n")[0]
    return textwrap.fill(
        first_line, 100, initial_indent=indent, subsequent_indent=indent
    )
