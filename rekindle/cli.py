"""Command-line interface for running daily campaigns, maintaining their state and running built-in jobs."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rekindle import plans
from rekindle.delivery.daily import CampaignState, DailyRun, Schedule
from rekindle.delivery.daily_segments import run_segments
from rekindle.delivery.history import (
    ALREADY_DONE,
    COMPLETED,
    ERROR,
    SKIPPED,
    WAITING,
    RunResult,
)
from rekindle.delivery.lane import HALTED
from rekindle.delivery.replay import replay_failures
from rekindle.delivery.sender import ProviderOutage
from rekindle.delivery.settings import DEFAULT_BATCH_SIZE, RateLimit, SendSettings
from rekindle.functions.time import utc_now
from rekindle.operators.scores import DEFAULT_THRESHOLD, PROBABILITY
from rekindle.operators.sent_log_files import merge_files, quarantine_table, read_files
from rekindle.operators.stores import RollingSearchCounts
from rekindle.plans.defaults import SCORE_TABLE, resolve_score_sources
from rekindle.session import build_session
from rekindle.sources.folders import Folder
from rekindle.sources.inputs import (
    read_if_present,
    read_renter_data,
    read_scores,
    read_table,
    read_tables,
)
from rekindle.sources.registry import parse_registry
from rekindle.sources.score_tables import open_score_tables

logger = logging.getLogger(__name__)

# Scheduler exit codes: success, manual intervention required, and retryable failure (EX_TEMPFAIL).
DONE, NEEDS_ATTENTION, TRY_AGAIN = 0, 1, 75


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs by name: public functions in ``plans`` that take ``(spark, data_dir)``."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rekindle").setLevel(logging.INFO)
    return args.command(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    parser = argparse.ArgumentParser(prog="rekindle", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    send_parents = [common_parser, _build_send_parser()]
    _add_run_options(
        subparsers.add_parser(
            "run", parents=send_parents, help="run a day and really send"
        )
    )
    replay_parser = subparsers.add_parser(
        "replay",
        parents=send_parents,
        help="really send again what failed, for all campaigns",
    )
    replay_parser.set_defaults(command=_replay)
    compact_parser = subparsers.add_parser(
        "compact", parents=[session_parser], help="merge the files of the sent log"
    )
    compact_parser.add_argument(
        "--state", required=True, help="the folder that the runs keep their state in"
    )
    compact_parser.set_defaults(command=_compact)
    job_subparsers = subparsers.add_parser(
        "job", help="run a ready-made job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_job_options(
            job_subparsers.add_parser(
                name, parents=[common_parser], help=summary, description=doc
            ),
            job,
        )
    return parser


def _build_send_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--state",
        required=True,
        help="the folder for the sent log, snapshots, reports and alerts",
    )
    parser.add_argument("--run-date", required=True, type=date.fromisoformat)
    parser.add_argument(
        "--provider",
        required=True,
        type=_provider,
        help="the provider callable, as module:name",
    )
    parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    parser.add_argument(
        "--lanes", type=int, help="tasks that call the provider side by side"
    )
    parser.add_argument(
        "--calls-per-second", type=int, help="the provider's rate limit"
    )
    parser.add_argument(
        "--breaker-failures",
        type=int,
        help="halt a lane after this many failed batches in a row",
    )
    parser.add_argument(
        "--at-most-once",
        action="store_true",
        help="never repeat a batch that a crash left in doubt",
    )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_day)
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--campaign", help="run this one campaign")
    target_group.add_argument(
        "--segments",
        action="store_true",
        help="run every segment of the segment_registry table",
    )
    target_group.add_argument(
        "--segments-file", type=Path, help="run every segment of this YAML registry"
    )
    campaign_group = parser.add_argument_group("with --campaign")
    campaign_group.add_argument(
        "--score-table", default=SCORE_TABLE, help="the model's table"
    )
    campaign_group.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="the lowest score"
    )
    campaign_group.add_argument(
        "--min-score-rows", type=int, default=0, help="fresh means more rows than this"
    )
    campaign_group.add_argument(
        "--freshness-hours",
        type=_hours,
        default=Schedule.freshness_wait,
        help="the wait for scores",
    )
    campaign_group.add_argument(
        "--once",
        action="store_true",
        help="do nothing if the size guard has judged this day already",
    )
    parser.add_argument(
        "--score-sources",
        type=_mapping,
        help="for segments: NAME=PATH,NAME=catalog:TABLE and so on",
    )
    parser.add_argument(
        "--time-limit-hours",
        type=_hours,
        default=Schedule.time_limit,
        help="give notice if done later",
    )
    parser.add_argument(
        "--recount-days",
        type=int,
        help="roll search counts forward, recounting every so many days",
    )
    parser.add_argument(
        "--best-first", action="store_true", help="send to the highest scores first"
    )
    parser.add_argument(
        "--canary",
        action="store_true",
        help="offer one renter first, as on a retry after an outage",
    )
    parser.add_argument(
        "--sent-log-files",
        help="a JSON sent log, or a folder of them, to take in before sending",
    )
    parser.add_argument(
        "--allow-corrupt-logs",
        action="store_true",
        help="send even if some of those are unreadable",
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose the job's keyword-only defaults as CLI options, parsed according to their type annotations."""
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    for param, default in (job.__kwdefaults__ or {}).items():
        param_type, *_ = get_args(job.__annotations__[param]) or [
            job.__annotations__[param]
        ]
        converter = {
            date: date.fromisoformat,
            datetime: datetime.fromisoformat,
            dict: _mapping,
        }.get(param_type, param_type)
        parser.add_argument(
            f"--{param.replace('_', '-')}",
            type=converter,
            default=default,
            help=f"default: {default}",
        )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _provider(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job_kwargs = {name: getattr(args, name) for name in args.job.__kwdefaults__ or {}}
    result = args.job(spark, args.data, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
    return DONE


def _build_send_settings(args: argparse.Namespace) -> SendSettings:
    return SendSettings(
        batch_size=args.batch_size,
        lanes=args.lanes,
        rate_limit=(
            None if args.calls_per_second is None else RateLimit(args.calls_per_second)
        ),
        breaker_failures=args.breaker_failures,
        at_most_once=args.at_most_once,
    )


def _load_campaign_state(
    spark: SparkSession, args: argparse.Namespace
) -> CampaignState:
    return CampaignState(
        Folder(spark, args.state),
        earlier_sends=read_if_present(spark, args.data, "sent_log"),
        earlier_reports=read_if_present(spark, args.data, "campaign_runs"),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    CampaignState(Folder(spark, args.state)).sent_log.compact().show(truncate=60)
    return DONE


def _replay(spark: SparkSession, args: argparse.Namespace) -> int:
    state = _load_campaign_state(spark, args)
    settings = _build_send_settings(args)
    tables = [
        state.attempts.read(),
        *read_tables(spark, args.data, "renter_profiles", "suppression_list"),
    ]
    outcomes = replay_failures(
        *tables, args.run_date, args.provider, state.sent_log, settings, state.attempts
    )
    outcome_counts = dict(outcomes.groupBy("outcome").count().collect())
    print(json.dumps(outcome_counts))
    return TRY_AGAIN if HALTED in outcome_counts else DONE


def _run_day(spark: SparkSession, args: argparse.Namespace) -> int:
    state = _load_campaign_state(spark, args)
    settings = replace(
        _build_send_settings(args), priority=PROBABILITY if args.best_first else None
    )
    schedule = Schedule(
        freshness_wait=args.freshness_hours,
        time_limit=args.time_limit_hours,
        once=args.once,
    )
    daily_run = DailyRun(
        state, args.provider, settings, canary=args.canary, schedule=schedule
    )
    if args.sent_log_files:
        quarantine = quarantine_table(state.folder / "quarantine")
        merge_files(
            read_files(spark, args.sent_log_files),
            state.sent_log,
            quarantine,
            args.allow_corrupt_logs,
        )
    try:
        results = _execute_daily_run(spark, daily_run, args)
    except ProviderOutage as outage:
        logger.error("%s", outage)
        return TRY_AGAIN
    for result in results:
        print(json.dumps(result.as_row(), default=str))
    exit_codes = {_get_exit_code(result) for result in results}
    # TRY_AGAIN takes precedence so waiting segments are retried even if another segment has already alerted on-call.
    return next(
        (code for code in (TRY_AGAIN, NEEDS_ATTENTION) if code in exit_codes), DONE
    )


def _get_exit_code(result: RunResult) -> int:
    all_sends_failed = result.summary.total_failed and not result.summary.total_sent
    if all_sends_failed or result.status in (WAITING, ERROR):
        return TRY_AGAIN
    return (
        DONE if result.status in (COMPLETED, SKIPPED, ALREADY_DONE) else NEEDS_ATTENTION
    )


def _execute_daily_run(
    spark: SparkSession, daily_run: DailyRun, args: argparse.Namespace
) -> list[RunResult]:
    data = read_renter_data(spark, args.data)
    run_date = args.run_date
    now = utc_now()
    if args.recount_days:
        counts = RollingSearchCounts(
            daily_run.state.folder / "search_counts", daily_run.rules
        )
        activity = data.activity
        refresh_counts = (
            counts.update
            if run_date.toordinal() % args.recount_days
            else counts.recount
        )

        def get_search_counts(day: date) -> DataFrame:
            if counts.table.location(day) is None:
                refresh_counts(activity, day)
            return counts.read(day)

        data = replace(data, stored_counts=get_search_counts)
    if args.campaign is not None:
        scores = read_scores(spark, args.data, args.score_table)
        return [
            daily_run.run(
                args.campaign,
                run_date,
                data,
                scores,
                args.threshold,
                args.min_score_rows,
                now,
            )
        ]
    if args.segments_file:
        registry = parse_registry(spark, args.segments_file.read_text(encoding="utf-8"))
    else:
        registry = read_table(spark, args.data, "segment_registry")
    score_tables = open_score_tables(
        spark, resolve_score_sources(args.score_sources, args.data)
    )
    return run_segments(daily_run, registry, run_date, data, score_tables, now)
