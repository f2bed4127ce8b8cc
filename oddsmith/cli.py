"""Command-line interface: ``python -m oddsmith <job> --data DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from oddsmith.plans import (
    binning,
    challengers,
    configured,
    deliveries,
    encoding,
    evaluation,
    exploration,
    intake,
    resampling,
    risk_models,
    scorecards,
    scoring,
    selection,
)
from oddsmith.session import build_session
from oddsmith.sources.runs import Run
from oddsmith.streaming import jobs as streams

_MODULES = (
    *(
        intake,
        exploration,
        binning,
        encoding,
        selection,
        resampling,
        risk_models,
        challengers,
    ),
    *(evaluation, scorecards, configured, scoring, deliveries, streams),
)

# A job is any public function defined in these modules whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its tables to the output directory, and show the first rows of the result."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output_dir, **options)
    else:
        result = job(spark, data_dir, **options)
    if job.__module__ != streams.__name__:
        result = Run(spark, f"{name}-result", output_dir).finish(result=result)[
            "result"
        ]
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oddsmith", description="Run a credit-risk job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n\n")[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the tables that the job writes",
        )
        subparser.add_argument(
            "--master",
            help="the Spark master; by default the one that spark-submit sets",
        )
        params = list(inspect.signature(job).parameters.values())[2:]
        for param in (p for p in params if p.name != "output_dir"):
            kwargs = (
                {"action": "store_true"}
                if param.annotation is bool
                else {"type": param.annotation}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", default=param.default, **kwargs
            )
    return parser
