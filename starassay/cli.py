"""Command-line interface: ``python -m starassay QUERY --data FOLDER [options]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Collection, Sequence
from dataclasses import fields
from typing import Any

from starassay.jobs.results import register_views
from starassay.jobs.scorecard import DETECTORS
from starassay.queries.catalog import QUERY_MODULES, QUERIES, discover_queries
from starassay.queries.options import Options
from starassay.queries.scores import rescore_single_target
from starassay.rules import (
    ActivityRules,
    DayRange,
    ProfileRules,
    validate_repo_name,
    parse_day,
)
from starassay.session import build_session
from starassay.sources.schemas import INPUT_TABLES
from starassay.toolkit.tables import FORMATS, Table

_THRESHOLD_PARSERS = {"int": int, "float": float, "date": parse_day}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, show the first rows and write the full result if ``--output`` is set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.query == "list":
        print(_format_listing())
        return
    if args.data is None:
        parser.error("--data is required")
    if args.database and not args.output:
        parser.error("--database needs --output")
    try:
        options = _build_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starassay").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = QUERIES[args.query](spark, args.data, options)
    if args.output:
        path = f"{args.output}/results/{args.query}/{args.format}"
        result = Table(spark, path, fmt=args.format).replace(result).read()
        print("Result:", path)
    if args.database:
        register_views(spark, args.output, args.database)
    result.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starassay", description="Find inauthentic stars on code repositories."
    )
    add = parser.add_argument
    add(
        "query",
        choices=["list", *QUERIES],
        metavar="QUERY",
        help="a query, or 'list' to see all",
    )
    add("--data", help="folder of input tables")
    add(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table kept elsewhere",
    )
    add(
        "--labels",
        metavar="FOLDER",
        help="an earlier run's output for a report to start from",
    )
    add(
        "--baseline",
        metavar="DAY",
        help="count label changes from this shard, or 'published'",
    )
    add(
        "--database",
        help="expose the results in --output as views in this catalog database",
    )
    add("--output", help="folder for result tables; without it nothing is kept")
    add(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the stored result",
    )
    add("--show", type=int, default=20, metavar="ROWS", help="rows to print")
    add("--master", help="Spark master, unless spark-submit names one")
    add(
        "--first-day",
        metavar="DAY",
        help="first archive shard, like 230101 or 2023-01-01",
    )
    add("--last-day", metavar="DAY", help="last archive shard")
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a threshold",
    )
    add("--run-id", help="name of the run to begin or resume")
    add("--repo", help="the repository, which rescore_single_target requires")
    add("--detector", choices=DETECTORS, help="limit run_all_detectors to one detector")
    add(
        "--redo",
        action="append",
        default=[],
        metavar="DAY",
        help="score this day's month again",
    )
    add("--landing", metavar="FOLDER", help="folder that a streaming job watches")
    add("--interval", help="keep a streaming job running, such as every '5 minutes'")
    return parser


def _build_options(args: argparse.Namespace) -> Options:
    valid_names = [
        field.name for cls in (ActivityRules, ProfileRules) for field in fields(cls)
    ]
    thresholds = _parse_assignments(args.set, valid_names)
    needs_repo = QUERIES[args.query] is rescore_single_target
    baseline = args.baseline or str(Options.baseline)
    return Options(
        output=args.output,
        days=DayRange.parse(args.first_day, args.last_day),
        activity_rules=ActivityRules(
            **_parse_rule_thresholds(ActivityRules, thresholds)
        ),
        profile_rules=ProfileRules(**_parse_rule_thresholds(ProfileRules, thresholds)),
        tables=_parse_assignments(args.table, INPUT_TABLES),
        labels=args.labels,
        baseline=None if baseline == "published" else parse_day(baseline),
        run_id=args.run_id,
        repo=validate_repo_name(args.repo) if needs_repo or args.repo else None,
        detectors=(args.detector,) if args.detector else DETECTORS,
        redo=tuple(map(parse_day, args.redo)),
        landing=args.landing,
        interval=args.interval,
    )


def _parse_assignments(
    arguments: Sequence[str], valid_names: Collection[str]
) -> dict[str, str]:
    """Parse ``NAME=VALUE`` arguments into a dict."""
    assignments = {}
    for argument in arguments:
        name, _, value = argument.partition("=")
        if name not in valid_names or not value:
            raise ValueError(
                f"{argument!r} is not NAME=VALUE with a name from {', '.join(valid_names)}"
            )
        assignments[name] = value
    return assignments


def _parse_rule_thresholds(
    rules_cls: type, thresholds: dict[str, str]
) -> dict[str, Any]:
    """Parse the thresholds that match fields of ``rules_cls``."""
    return {
        field.name: _THRESHOLD_PARSERS[field.type](thresholds[field.name])
        for field in fields(rules_cls)
        if field.name in thresholds
    }


def _format_listing() -> str:
    sections = []
    for module in QUERY_MODULES:
        lines = [
            f"  {name}\n      {query.__doc__}"
            for name, query in discover_queries(module).items()
        ]
        sections.append("\n".join([module.__doc__, *lines]))
    return "\n\n".join(sections)
