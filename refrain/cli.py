"""The command line: run the streaming jobs, query their store, or run any job over a data folder."""

import argparse
import inspect
import signal
import threading
import tomllib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from refrain import plans
from refrain.app import JOBS, open_document_store, run_streaming_jobs
from refrain.session import build_session
from refrain.settings import Settings, load_settings
from refrain.sinks.keyed import KeyedTable


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--env",
        default="local",
        help="whose settings override the base ones (default: local)",
    )
    config_parser.add_argument(
        "--config-dir",
        help="a folder with base.toml and <env>.toml, instead of the built-in one",
    )

    override_parser = argparse.ArgumentParser(add_help=False)
    override_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_override,
        metavar="KEY=VALUE",
        help="a setting, written in TOML",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="DIR", help="write the whole result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="otherwise, print this many rows (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="refrain", description=__doc__)
    commands = parser.add_subparsers(required=True)

    stream = commands.add_parser(
        "stream",
        parents=[config_parser, override_parser],
        help="run the collect and aggregate jobs",
    )
    stream.add_argument("job", nargs="?", default="all", choices=JOBS)
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop once all input that has arrived is processed",
    )
    stream.set_defaults(command=_stream)

    query = commands.add_parser(
        "query",
        parents=[config_parser, override_parser, output_parser],
        help="query the store with SQL",
    )
    query.add_argument("statement", nargs="?", help="default: all documents")
    query.set_defaults(command=_query)

    compact = commands.add_parser(
        "compact",
        parents=[config_parser, override_parser],
        help="compact a Parquet store and list the folders it can spare",
    )
    compact.set_defaults(command=_compact)

    run = commands.add_parser(
        "run",
        parents=[override_parser, output_parser],
        help="run a job over a folder of recorded tables",
    )
    run.add_argument(
        "job",
        choices=plans.__all__,
        metavar="job",
        help="one of the jobs that 'list' shows",
    )
    run.add_argument("data_dir")
    run.set_defaults(command=_run)

    commands.add_parser("list", help="show the jobs that 'run' knows").set_defaults(
        command=_list
    )
    return parser


def _stream(options: argparse.Namespace) -> None:
    settings = _load_cli_settings(options)
    spark = build_session(f"refrain {options.job}", settings.spark)
    with run_streaming_jobs(spark, settings, options.job) as jobs:
        if options.drain:
            jobs.drain()
        else:
            _await_termination(spark)


def _await_termination(spark: SparkSession) -> None:
    """Block until SIGINT, SIGTERM or query termination. Raise as soon as a query fails."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    while not stop_event.is_set():
        if spark.streams.awaitAnyTermination(timeout=1):
            return


def _query(options: argparse.Namespace) -> None:
    settings = _load_cli_settings(options)
    spark = build_session("refrain query", settings.spark)
    open_document_store(spark, settings).declare(settings.table_name)
    _output_result(
        (
            spark.sql(options.statement)
            if options.statement
            else spark.table(settings.table_name)
        ),
        options,
    )


def _compact(options: argparse.Namespace) -> None:
    settings = _load_cli_settings(options)
    store = open_document_store(
        build_session("refrain compact", settings.spark), settings
    )
    if not isinstance(store, KeyedTable):
        raise SystemExit("only a Parquet store with a key has old versions to compact")
    store.compact()
    for path in store.superseded():
        print(path)


def _run(options: argparse.Namespace) -> None:
    job = getattr(plans, options.job)
    settings = {
        key: value for override in options.set for key, value in override.items()
    }
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_keys := settings.keys() - set(job_params):
        raise SystemExit(
            f"{options.job} has no setting {min(unknown_keys)}; it has {', '.join(job_params) or 'none'}"
        )
    _output_result(
        job(build_session(f"refrain {options.job}"), options.data_dir, **settings),
        options,
    )


def _list(_options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(getattr(plans, name)).splitlines()[0]
        for name in plans.__all__
    }
    print("\n".join(f"{name:26}{summary}" for name, summary in summaries.items()))


def _load_cli_settings(options: argparse.Namespace) -> Settings:
    try:
        return load_settings(options.env, *options.set, config_dir=options.config_dir)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _parse_override(text: str) -> dict[str, Any]:
    """Parse an override such as ``a.b=1`` into a nested dict. Invalid TOML values are treated as strings."""
    key, separator, value = text.partition("=")
    for line in (text, f"{key}{separator}'''{value}'''"):
        try:
            return tomllib.loads(line)
        except tomllib.TOMLDecodeError:
            continue
    raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
