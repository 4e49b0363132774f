"""Command-line interface: ``python -m emberline <job> --option value ...``. Options come from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from emberline.jobs import (
    aggregates,
    alerts,
    ingest,
    joins,
    patterns,
    repair,
    summaries,
    tables,
    windows,
    words,
)
from emberline.session import build_session
from emberline.streaming.job import StreamJob

JOBS: Sequence[Callable[..., Any]] = (
    words.count_words_in_files,
    words.running_word_counts,
    words.word_totals,
    words.top_words,
    words.frequent_words,
    ingest.collect_lines,
    ingest.generate_readings,
    ingest.validate_lines,
    ingest.ingest_topic,
    ingest.archive_sources,
    ingest.merge_reading_feeds,
    ingest.drop_resends,
    ingest.publish_latest_temperatures,
    tables.stream_csv_table,
    tables.stream_declared_csv,
    tables.select_and_filter,
    tables.sql_on_table,
    tables.sql_on_stream,
    tables.sql_on_catalog,
    aggregates.route_readings,
    aggregates.route_rolling_extremes,
    aggregates.rolling_sums,
    aggregates.sensor_totals,
    aggregates.sensor_profiles,
    aggregates.count_window_summaries,
    aggregates.band_counts,
    aggregates.clocked_snapshots,
    windows.event_time_windows,
    windows.processing_time_windows,
    windows.punctuated_windows,
    windows.periodic_windows,
    windows.topic_windows,
    windows.active_topic_windows,
    windows.sliding_windows,
    windows.sliding_windows_with_grace,
    windows.chained_windows,
    windows.window_update_log,
    windows.stream_sessions,
    windows.hot_window_alerts,
    summaries.window_means,
    summaries.rollups,
    summaries.ingestion_lag,
    summaries.active_sensors,
    repair.publish_windows,
    repair.merge_late_readings,
    alerts.jump_alerts,
    alerts.topic_jump_alerts,
    alerts.expiring_jump_alerts,
    alerts.backfilled_jump_alerts,
    alerts.rise_alerts,
    alerts.throttled_rise_alerts,
    alerts.combined_alerts,
    alerts.silence_notices,
    joins.check_rules,
    joins.setpoint_alerts,
    joins.readings_before_faults,
    patterns.warm_run_alerts,
    patterns.audit_acknowledgements,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        if hints["return"] is StreamJob:
            mode = subparser.add_mutually_exclusive_group()
            mode.add_argument(
                "--follow",
                metavar="INTERVAL",
                help="keep running, and look for input this often",
            )
            mode.add_argument(
                "--end-of-input",
                action="store_true",
                help="close all windows and fire all timers",
            )
            subparser.add_argument(
                "--set-aside",
                metavar="FOLDER",
                help="put rows that are out of order here, and go on",
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(iter(get_args(hint)), hint),
        nargs="+" if get_origin(hint) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Streaming jobs process the available input and stop, unless ``--follow`` is set."""
    options = vars(build_parser().parse_args(argv))
    job_func = options.pop("job")
    follow = options.pop("follow", None)
    end_of_input = options.pop("end_of_input", False)
    out_of_order_path = options.pop("set_aside", None)
    job = job_func(build_session(f"emberline {job_func.__name__}"), **options)
    if out_of_order_path:
        job.set_aside_out_of_order(out_of_order_path)
    if follow:
        job.start(every=follow).awaitTermination()
    elif isinstance(job, StreamJob):
        job.run(end_of_input)
