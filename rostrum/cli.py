"""Command-line interface for listing jobs and running them on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rostrum.functions.selectors import Selector, css, xpath
from rostrum.plans import (
    auditing,
    crawling,
    learning,
    loading,
    publishing,
    releases,
    research,
    scraping,
    streams,
)
from rostrum.session import build_session
from rostrum.sources.filesystem import Folder, write_table

JOB_MODULES = (
    loading,
    publishing,
    releases,
    crawling,
    scraping,
    auditing,
    research,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _selectors(text: str) -> dict[str, Selector]:
    """Parse a JSON object mapping field names to selectors. A leading slash means XPath; anything else is CSS."""
    return {
        name: (xpath if source.startswith("/") else css)(source)
        for name, source in json.loads(text).items()
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter whose default has a supported type."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag, default = f"--{name.replace('_', '-')}", parameter.default
        if isinstance(default, tuple):
            subparser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        elif isinstance(default, (str, int, float)):
            converter = json.loads if isinstance(default, bool) else type(default)
            subparser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
        elif isinstance(default, dict):
            default_json = json.dumps(
                {field: selector.source for field, selector in default.items()}
            )
            subparser.add_argument(
                flag, type=_selectors, default=default_json, help="default: %(default)s"
            )
        elif default is None and name != "output_dir":
            subparser.add_argument(flag)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            help="write the result and any side tables here instead of showing it",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
    program: str = "rostrum",
) -> None:
    """Run the requested job from ``offered`` (default: :func:`discover_jobs`) and show or write its result."""
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered, program).parse_args(argv))
    job = offered[options.pop("job")]
    output_dir = options["output_dir"]
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rostrum").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if not output_dir:
        result.show()
        return
    # Resumable jobs reuse the output directory, so write each run's result to its own subdirectory.
    results_dir = Folder(spark, output_dir) / "results"
    run_dir = results_dir / f"{len(results_dir.children()) + 1:06d}"
    write_table(result, run_dir)
    print(run_dir.path)
