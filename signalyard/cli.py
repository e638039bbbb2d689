"""Command-line interface: ``python -m signalyard JOB --option value ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from signalyard.jobs import commands, compaction, retention
from signalyard.jobs.dead_letter_replay import replay_dead_letters
from signalyard.session import build_session
from signalyard.streaming import (
    alert_handling,
    cold_path,
    hot_path,
    hot_upkeep,
    intake,
    live_windows,
    scoring,
)
from signalyard.streaming.runtime import BACKLOG, CATCH_UP, LIVE

DEFAULT_JOB = "hot-path"
PACING_PRESETS = {"live": LIVE, "catch-up": CATCH_UP, "backlog": BACKLOG}
MAX_REPORT_ROWS = 50
_PACING_OPTIONS = (
    "grace_ms",
    "trigger_seconds",
    "files_per_batch",
    "records_per_batch",
)
_PACING_FIELDS = (*_PACING_OPTIONS, "backlog_complete")

JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "router": intake.run_router,
    "landing-intake": intake.run_landing_intake,
    "trace-buffer": intake.run_trace_buffer,
    "hot-path": hot_path.run_hot_path,
    "live-windows": live_windows.run_live_windows,
    "approximate-features": hot_path.run_approximate_features,
    "incident-scoring": scoring.run_incident_scoring,
    "deduplicate": hot_upkeep.run_deduplication,
    "late-corrections": hot_upkeep.run_late_corrections,
    "anomaly-log-join": hot_upkeep.run_anomaly_log_join,
    "cold-path": cold_path.run_cold_path,
    "cold-ingest": cold_path.run_cold_ingest,
    "red-metrics": cold_path.run_red_metrics,
    "notifications": alert_handling.run_notifications,
    "alert-episodes": alert_handling.run_episodes,
    "alert-status": alert_handling.run_status,
    "backfill": commands.run_backfill,
    "replay-dead-letters": replay_dead_letters,
    "merge-logs": commands.merge_logs,
    "compact-logs": compaction.compact_logs,
    "index-logs": commands.index_logs,
    "lookup": commands.lookup_logs,
    "follow-spans": commands.follow_spans,
    "expire-logs": retention.expire_logs,
    "expire-metrics": retention.expire_metrics,
    "store-topic": commands.store_topic,
    "expire-topic": retention.expire_topic,
    "expired-deliveries": commands.print_expired_deliveries,
    "current-paths": commands.print_current_paths,
    "retired-paths": commands.print_retired_paths,
    "dashboard": commands.refresh_dashboard,
    "export-features": commands.export_features,
    "fit-incident-model": commands.train_incident_model,
    "query": commands.run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "signalyard",
        description=f"Run a telemetry job; {DEFAULT_JOB} if none is named.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    value_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    if parameter.name == "pace":
        parser.add_argument(flag, choices=PACING_PRESETS, default="live")
        parser.add_argument(
            "--backlog-complete", action=argparse.BooleanOptionalAction, default=True
        )
        for name in _PACING_OPTIONS:
            parser.add_argument(
                _to_cli_flag(name),
                type=int,
                default=getattr(LIVE, name),
                help="default: %(default)s",
            )
    elif value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=value_type, required=True)
    else:
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected by ``argv`` and show the first rows of its report, if it returns one."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_JOB)
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("command")]
    if "pace" in options:
        options["pace"] = replace(
            PACING_PRESETS[options["pace"]],
            **{name: options.pop(name) for name in _PACING_FIELDS},
        )
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = job(spark or build_session(), **options)
    if report is not None:
        report.show(MAX_REPORT_ROWS, truncate=80)
