"""Command-line interface. See ``python -m riskloom --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import plans, streaming
from riskloom.models.settings import BoostingSettings, FoldSettings
from riskloom.plans.csv_import import import_csv_tables
from riskloom.plans.matrix import build_features
from riskloom.plans.scoring import (
    DEBUG_ROWS,
    run_scoring,
    score_new_applicants,
    train_on_stored_matrix,
)
from riskloom.session import build_session
from riskloom.sources.csv_files import MULTI_LINE_SETTING
from riskloom.sources.location import Location

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster and Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    options.command(options)


def find_jobs() -> dict[str, Job]:
    """Discover public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    functions = [
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ]
    return {
        name: function
        for name, function in functions
        if not name.startswith("_") and _is_job(function)
    }


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    data_args, output_args, boosting_args, cv_args, build_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data_args.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, as Parquet or headed CSV",
    )
    data_args.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )
    output_args.add_argument("--output", required=True, help="folder for the results")
    boosting_args.add_argument(
        "--settings",
        help="JSON file of boosting settings, such as the one that a search writes",
    )
    boosting_args.add_argument("--max-rounds", type=int, help="most trees per model")
    cv_args.add_argument(
        "--folds", type=int, default=FoldSettings.count, help="number of folds"
    )
    cv_args.add_argument(
        "--stratify",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="share classes evenly",
    )
    cv_args.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="FEATURE",
        help="features to keep from the models",
    )
    build_args.add_argument(
        "--resume",
        action="store_true",
        help="reuse the feature blocks of a stopped run",
    )
    build_args.add_argument(
        "--no-missing-level", action="store_true", help="give null categories no column"
    )

    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Credit-risk features, models and reports on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run", _run, data_args, output_args, boosting_args, cv_args, build_args
    )
    run_parser.add_argument(
        "--debug",
        action="store_true",
        help=f"use only the first {DEBUG_ROWS} rows of each input",
    )
    features_parser = add_command(
        "features", _features, data_args, output_args, build_args
    )
    features_parser.add_argument(
        "--row-limit",
        type=int,
        help="for a trial, use only this many rows of each input",
    )
    add_command("train", _train, output_args, boosting_args, cv_args).add_argument(
        "--features", required=True, help="output of 'features'"
    )
    add_command("score", _score, data_args, output_args).add_argument(
        "--model", required=True, help="'model' folder of a run"
    )
    add_command("import", _import, output_args).add_argument(
        "--data", required=True, help="folder of the input CSV files"
    )
    job_parser = add_command("job", _job, data_args, output_args, boosting_args)
    job_parser.add_argument(
        "name", choices=find_jobs(), metavar="NAME", help="see 'jobs'"
    )
    job_parser.add_argument(
        "--no-missing-level",
        action="store_true",
        help="for block jobs, give null categories no column",
    )
    add_command("jobs", _jobs)
    return parser


def _run(options: argparse.Namespace) -> None:
    """Build the features, cross-validate and write the score file."""
    spark = _create_session(options)
    settings = _resolve_boosting_settings(spark, options)
    folds = FoldSettings(options.folds, options.stratify)
    flags = {
        "debug": options.debug,
        "resume": options.resume,
        "missing_level": not options.no_missing_level,
    }
    run_scoring(
        spark, options.data, options.output, settings, folds, options.exclude, **flags
    )


def _features(options: argparse.Namespace) -> None:
    """Build and store the feature matrix."""
    missing_level = not options.no_missing_level
    build_features(
        _create_session(options),
        options.data,
        options.output,
        options.resume,
        missing_level,
        options.row_limit,
    )


def _train(options: argparse.Namespace) -> None:
    """Cross-validate on a stored matrix and write the score file."""
    spark = build_session()
    settings = _resolve_boosting_settings(spark, options)
    folds = FoldSettings(options.folds, options.stratify)
    train_on_stored_matrix(
        spark, options.features, options.output, settings, folds, options.exclude
    )


def _score(options: argparse.Namespace) -> None:
    """Score new applicants with a stored model."""
    score_new_applicants(
        _create_session(options), options.data, options.model, options.output
    )


def _import(options: argparse.Namespace) -> None:
    """Turn CSV inputs into typed Parquet tables, with control totals."""
    import_csv_tables(build_session(), options.data, options.output)


def _job(options: argparse.Namespace) -> None:
    """Run any single job, and store what it returns as 'result'."""
    spark = _create_session(options)
    job = find_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if "output_dir" in job_params else {}
    if "settings" in job_params:
        job_kwargs["settings"] = _resolve_boosting_settings(spark, options)
    if options.no_missing_level:
        job_kwargs["missing_level"] = False
    (Location(spark, options.output) / "result").write_table(
        job(spark, options.data, **job_kwargs)
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in find_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        settings={MULTI_LINE_SETTING: "true"} if options.multi_line else {}
    )


def _resolve_boosting_settings(
    spark: SparkSession, options: argparse.Namespace
) -> BoostingSettings:
    overrides = (
        Location(spark, options.settings).read_json() if options.settings else {}
    )
    if options.max_rounds is not None:
        overrides["max_rounds"] = options.max_rounds
    return BoostingSettings(**overrides)
