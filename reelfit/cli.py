"""Command-line interface to list jobs, run a job, or show a saved bundle."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from reelfit.models.boosting import TreeSettings
from reelfit.models.effects import Shrinkage
from reelfit.models.families import Lambdas
from reelfit.plans import (
    deployment,
    evaluation,
    ingestion,
    live,
    prediction,
    preparation,
    profiling,
    study,
    trees,
    updates,
    validation,
)
from reelfit.session import build_session
from reelfit.sources.archives import Members
from reelfit.storage.bundles import load_bundle, save_bundle

_JOB_MODULES = (
    study,
    ingestion,
    preparation,
    profiling,
    prediction,
    evaluation,
    validation,
    trees,
    deployment,
    updates,
    live,
)

# Maps each TreeSettings field to its CLI option.
_TREE_OPTIONS = {
    "n_rounds": "--rounds",
    "max_depth": "--depth",
    "learning_rate": "--rate",
    "min_gain": "--min-gain",
    "column_share": "--column-share",
    "min_leaf_rows": "--min-leaf-rows",
    "row_share": "--row-share",
    "seed": "--seed",
}

# Maps each job-specific parameter to the CLI option or option group that supplies it.
_PARAM_TO_OPTION = {
    "splits_dir": "--splits",
    "positions_dir": "--positions",
    "model_dir": "--saved-model",
    "model": "--model",
    "lambdas": "--lambdas",
    "stop_after": "--stop-after",
    "trees": "tree settings",
    "members": "archive members",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public job-module function that returns a DataFrame."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and func.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelfit").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelfit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder of input tables, text files or zip archives"
    )
    run_parser.add_argument("output_dir", nargs="?", help="where to save the results")
    run_parser.add_argument(
        "--splits", dest="splits_dir", help="saved train/test pairs to score on"
    )
    run_parser.add_argument(
        "--positions", dest="positions_dir", help="table of index lists to score on"
    )
    run_parser.add_argument(
        "--saved-model", dest="model_dir", help="saved final model to score with"
    )
    run_parser.add_argument(
        "--model", help="additive_ or boosted_, then basic, two_genre or all_genre"
    )
    run_parser.add_argument(
        "--lambdas", type=_lambdas, help="MOVIE,USER or where tuned ones are saved"
    )
    run_parser.add_argument(
        "--stop-after", type=int, help="the round after which a first run stops"
    )
    tree_group = run_parser.add_argument_group("tree settings")
    for name, option in _TREE_OPTIONS.items():
        default = getattr(TreeSettings, name)
        tree_group.add_argument(
            option, dest=name, type=type(default), help=f"default {default}"
        )
    archive_group = run_parser.add_argument_group("archive members")
    archive_group.add_argument(
        "--ratings-member", dest="ratings", help=f"default {Members.ratings}"
    )
    archive_group.add_argument(
        "--movies-member", dest="movies", help=f"default {Members.movies}"
    )

    show_parser = subparsers.add_parser(
        "show", help="print the tables of a saved bundle"
    )
    show_parser.set_defaults(command=_show)
    show_parser.add_argument("location")
    show_parser.add_argument(
        "names", nargs="*", help="the tables to print; all by default"
    )
    for subparser in (run_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print per table"
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _lambdas(text: str) -> Lambdas:
    match = re.fullmatch(r"(-?[\d.]+),(-?[\d.]+)", text)
    return Shrinkage(*map(float, match.groups())) if match else text


def _build_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments, exiting on an unsupported or missing required option."""
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    for name, settings_cls in (("trees", TreeSettings), ("members", Members)):
        if settings := {
            f.name: provided[f.name] for f in fields(settings_cls) if f.name in provided
        }:
            provided[name] = settings_cls(**settings)
    parameters = inspect.signature(discover_jobs()[options.job]).parameters
    for name, option in _PARAM_TO_OPTION.items():
        if name in provided and name not in parameters:
            raise SystemExit(f"{options.job} takes no {option}")
        is_required = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        if is_required and name not in provided:
            raise SystemExit(f"{options.job} needs {option}")
    return {name: provided[name] for name in parameters if name in provided}


def _run(options: argparse.Namespace) -> None:
    job_kwargs = _build_job_arguments(options)
    spark = build_session()
    result_df = discover_jobs()[options.job](spark, **job_kwargs)
    if options.output_dir and "output_dir" not in job_kwargs:
        result_df = save_bundle(spark, options.output_dir, {options.job: result_df})[
            options.job
        ]
    result_df.show(options.rows)


def _show(options: argparse.Namespace) -> None:
    bundle = load_bundle(build_session(), options.location)
    for name in options.names or bundle:
        print(name)
        bundle[name].show(options.rows)
