"""Command-line interface with one subcommand per job and one option per keyword parameter."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Annotated, Literal, get_args, get_origin, get_type_hints

from pacegate.functions.parsing import REQUIRED
from pacegate.plans.catalog import Job, get_all_jobs
from pacegate.session import start_session

log = logging.getLogger("pacegate")

EXIT_FAILURE = 1
EXIT_INTERRUPTED = 130


def _get_option_converter(annotation: object) -> Callable[[str], object]:
    """Return an argparse converter for a type annotation. Optional types also accept 'none'."""
    option_types = get_args(annotation) or (annotation,)

    def value(text: str) -> object:
        return (
            None
            if NoneType in option_types and text == "none"
            else option_types[0](text)
        )

    return value


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: object,
    default: object = None,
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = None if default is None else f"default: {default}"
    if get_origin(annotation) is Annotated:
        annotation, help_text = get_args(annotation)
    if help_text == REQUIRED:
        parser.add_argument(
            flag, type=annotation, required=True, help=f"such as {default}"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(annotation) is Literal:
        parser.add_argument(
            flag, choices=get_args(annotation), default=default, help=help_text
        )
    else:
        parser.add_argument(
            flag,
            type=_get_option_converter(annotation),
            default=default,
            help=help_text,
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
        elif parameter.kind is parameter.VAR_KEYWORD:
            shared_options = get_type_hints(
                *get_args(parameter.annotation), include_extras=True
            )
            for name, annotation in shared_options.items():
                _add_option(parser, name, annotation)


def build_parser(catalog: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``catalog``, which defaults to the speed enforcement jobs."""
    parser = argparse.ArgumentParser(
        prog="pacegate", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (catalog or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print unless saved"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit status."""
    catalog = catalog or get_all_jobs()
    options = vars(build_parser(catalog).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = start_session()
        # Handle a scheduler's SIGTERM like Ctrl-C, so that running streams shut down gracefully.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        result = catalog[name](spark, options.pop("data_dir"), **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(n_rows, truncate=False)
    except KeyboardInterrupt:
        log.warning("%s was interrupted", name)
        return EXIT_INTERRUPTED
    except Exception:
        log.exception("%s failed", name)
        return EXIT_FAILURE
    return 0
