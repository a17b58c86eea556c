"""Run any job from the command line: ``python -m podium JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from podium.catalog import jobs
from podium.session import build_session

_HELP_FORMATTER = argparse.RawDescriptionHelpFormatter


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run the job named in ``argv`` and return the exit code. ``offered`` overrides the default job catalog."""
    options = vars(_build_parser(offered or jobs()).parse_args(argv))
    job, save, show, fail_on_rows = (
        options.pop(name) for name in ("job", "save", "show", "fail_on_rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("podium").setLevel(logging.INFO)

    spark = build_session(settings=dict(options.pop("conf")))
    result = job(spark, **options)
    if save:
        result.write.save(save)
        result = spark.read.schema(result.schema).load(save)
    else:
        result.show(show, truncate=60)
    return int(fail_on_rows and not result.isEmpty())


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="podium", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=_HELP_FORMATTER,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        subparser.add_argument(
            "--fail-on-rows",
            action="store_true",
            help="exit with 1 unless the result is empty",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the Spark session and the input directory."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(flag, required=True)
        elif isinstance(default, bool):
            subparser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            subparser.add_argument(
                flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
            )
        else:
            value_type = getattr(
                parameter.annotation, "__args__", [parameter.annotation]
            )[0]
            subparser.add_argument(
                flag, type=value_type, default=default, help="default: %(default)s"
            )
