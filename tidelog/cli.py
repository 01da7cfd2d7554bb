"""Command-line interface to run one job on stored logs or both streaming jobs continuously."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from tidelog.config import AppConfig, ConfigError
from tidelog.plans.application import Application
from tidelog.plans.catalog import JOBS
from tidelog.session import build_session

logger = logging.getLogger("tidelog")


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# argparse options for each job parameter type. Unlisted types are passed as strings.
_ARGPARSE_KWARGS_BY_TYPE: dict[type, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": instant, "metavar": "ISO-TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if options.command == "run":
        return _run(options)
    try:
        config = AppConfig.from_toml(options.config)
    except (ConfigError, OSError) as error:
        parser.error(f"{options.config}: {error}")
    return _run_streams(config, options.master)


def _run(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_parameters(job)
    }
    result_df = job(
        build_session(options.job, options.master), options.data, **job_kwargs
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0


def _run_streams(config: AppConfig, master: str | None) -> int:
    spark = build_session(config.application_id, master)
    application = Application(spark, config)
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: application.stop_requested.set())
    with application:
        while application.is_running() and not application.stop_requested.wait(
            timeout=1
        ):
            pass
    failures = application.failures()
    for name, error in failures.items():
        logger.error("%s: %s", name, error)
    return 1 if failures else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidelog", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    stream_parser = subparsers.add_parser(
        "stream", help="run the order and login streams until stopped"
    )
    stream_parser.add_argument(
        "config", help="TOML file with the application's settings"
    )

    run_parser = subparsers.add_parser("run", help="run one job on stored logs")
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        doc = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        job_parser.add_argument(
            "--output", help="new folder for the result; without it, a preview"
        )
        for param in _get_job_parameters(job):
            is_required = param.default is param.empty
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=is_required,
                default=None if is_required else param.default,
                help=None if is_required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {}),
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]
