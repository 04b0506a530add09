"""Command-line interface to evaluate one campaign, report on all campaigns, or run a predefined query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from liftledger.campaigns import DEFAULT_POST_DAYS, DEFAULT_PRE_DAYS, TargetedCampaign
from liftledger.errors import DataCheckError, SchemaError
from liftledger.functions.draws import DEFAULT_SEED
from liftledger.functions.times import Period, as_datetime
from liftledger.plans.report import evaluate_campaigns
from liftledger.plans.study import FULL, QUICK, UNTRIMMED, Learners, StudySettings
from liftledger.plans.targeted import evaluate_campaign, study_campaign
from liftledger.queries import (
    customers,
    effects,
    orders,
    portfolio,
    propensity,
    regional,
    series,
    streams,
    uplift,
)
from liftledger.session import build_session
from liftledger.sources.exports import CSV, PARQUET, write_export, read_export
from liftledger.sources.warehouse import ColumnNames, Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

_FORMATS = {"parquet": PARQUET, "csv": CSV}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            orders,
            customers,
            propensity,
            uplift,
            effects,
            series,
            regional,
            portfolio,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit code 1 if schema validation or a data check fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("liftledger").setLevel(logging.INFO)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (DataCheckError, SchemaError) as error:
        log.error("%s", error)
        return 1
    result.show(
        MAX_DISPLAY_ROWS, truncate=False, vertical=args.command in ("evaluate", "study")
    )
    return 0


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return evaluate_campaign(
        *_build_targeted_job_args(spark, args), _build_settings(UNTRIMMED, args)
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return study_campaign(
        *_build_targeted_job_args(spark, args),
        _build_settings(FULL if args.full else QUICK, args),
    ).summary


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _build_warehouse(spark, args)
    return _export_and_reload(
        evaluate_campaigns(
            warehouse, warehouse.campaigns, settings=_build_settings(UNTRIMMED, args)
        ),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _export_and_reload(discover_queries()[args.name](spark, args.data), args)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    column_names = ColumnNames(
        *(getattr(args, f"{field.name}_column") for field in fields(ColumnNames))
    )
    return Warehouse.in_folder(spark, args.data).with_names(column_names)


def _build_targeted_job_args(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, TargetedCampaign, Period, str]:
    campaign = TargetedCampaign(
        args.code, args.start, args.end, args.pre_days, args.post_days
    )
    return (
        _build_warehouse(spark, args),
        campaign,
        Period(args.load_from, args.load_to),
        args.output,
    )


def _build_settings(preset: StudySettings, args: argparse.Namespace) -> StudySettings:
    learners = (
        Learners.boosted(seed=args.seed)
        if args.learners == "boosted"
        else Learners.linear()
    )
    replicates = preset.replicates if args.replicates is None else args.replicates
    return replace(preset, learners=learners, replicates=replicates, seed=args.seed)


def _export_and_reload(result: DataFrame, args: argparse.Namespace) -> DataFrame:
    if args.output is None:
        return result
    log.info(
        "Saved the result to %s",
        write_export(result, args.output, _FORMATS[args.format]),
    )
    return read_export(result.sparkSession, args.output, _FORMATS[args.format])


def _build_parser() -> argparse.ArgumentParser:
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument(
        "--data", required=True, help="folder that holds the tables as <name>.parquet"
    )
    source_options.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit or Spark's settings give",
    )

    model_options = argparse.ArgumentParser(add_help=False)
    model_options.add_argument(
        "--learners", choices=("linear", "boosted"), default="linear"
    )
    model_options.add_argument(
        "--replicates", type=int, help="bootstrap resamples; 0 skips the interval"
    )
    model_options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for field in fields(ColumnNames):
        option = f"--{field.name.replace('_', '-')}-column"
        model_options.add_argument(
            option, default=field.default, metavar="NAME", help="default: %(default)s"
        )

    targeted_options = argparse.ArgumentParser(add_help=False)
    targeted_options.add_argument(
        "--code", required=True, help="the campaign's promo code"
    )
    targeted_options.add_argument(
        "--start", required=True, type=as_datetime, help="first day of the campaign"
    )
    targeted_options.add_argument(
        "--end", required=True, type=as_datetime, help="last day of the campaign"
    )
    targeted_options.add_argument(
        "--pre-days",
        type=int,
        default=DEFAULT_PRE_DAYS,
        help="days in which to be active",
    )
    targeted_options.add_argument(
        "--post-days",
        type=int,
        default=DEFAULT_POST_DAYS,
        help="days that give the outcome",
    )
    targeted_options.add_argument(
        "--load-from", type=as_datetime, help="ignore orders before this time"
    )
    targeted_options.add_argument(
        "--load-to", type=as_datetime, help="ignore orders after this time"
    )
    targeted_options.add_argument(
        "--output", required=True, help="folder for the results"
    )

    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument("--output", help="folder to export the whole result to")
    export_options.add_argument("--format", choices=_FORMATS, default="parquet")

    parser = argparse.ArgumentParser(
        prog="liftledger", description="Estimate the extra revenue of campaigns."
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    evaluate = add_command(
        "evaluate",
        parents=[source_options, targeted_options, model_options],
        help="one targeted campaign, with CSV predictions",
    )
    evaluate.set_defaults(run=_evaluate)
    study = add_command(
        "study",
        parents=[source_options, targeted_options, model_options],
        help="one targeted campaign, trimmed and with diagnostics",
    )
    study.add_argument(
        "--full",
        action="store_true",
        help="add the bootstrap interval and the cross-check",
    )
    study.set_defaults(run=_study)
    report = add_command(
        "report",
        parents=[source_options, model_options, export_options],
        help="every campaign in the campaigns table",
    )
    report.set_defaults(run=_report)
    query = add_command(
        "query", parents=[source_options, export_options], help="a ready-made query"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.set_defaults(run=_query)
    add_command("list", help="the ready-made queries")
    return parser
