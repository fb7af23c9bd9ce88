"""Command-line interface: `python -m chalkline <command> --settings <file>`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from chalkline.catalog import Query, get_all_queries
from chalkline.plans.backfill import ANSWERS, EVIDENCE, export_backfill
from chalkline.plans.daily_run import DAILY_JOBS, run_daily_jobs
from chalkline.plans.erasure import erase_users
from chalkline.plans.ingest import COLLECTIONS, import_collection
from chalkline.session import LARGE_STATE_CONF, build_session
from chalkline.settings import Settings
from chalkline.sinks.daily_table import Interval
from chalkline.sinks.published import Export, PublishedFolder
from chalkline.sinks.topics import publish_replay_messages
from chalkline.sources.tables import TOPICS, Tables
from chalkline.streaming.current_answers import CurrentAnswers
from chalkline.streaming.organisations import SurveyOrganisations
from chalkline.streaming.results import LatestScores, SurveyTally
from chalkline.streaming.runner import run_concurrently
from chalkline.streaming.traffic import (
    FirstAnnouncements,
    HourlyCounts,
    SyncDelays,
    SyncSessions,
)
from chalkline.streaming.validation import MessageValidation
from chalkline.streaming.workers import WORKERS
from chalkline.workspace import scratch_space

STREAM_JOBS = {
    job.name: job
    for job in (
        *WORKERS,
        MessageValidation,
        CurrentAnswers,
        SurveyOrganisations,
        FirstAnnouncements,
        HourlyCounts,
        SyncSessions,
        SyncDelays,
        SurveyTally,
        LatestScores,
    )
}

_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    spark = build_session(f"chalkline {arguments.command}", LARGE_STATE_CONF)
    arguments.run(spark, arguments.settings, arguments)


def _daily(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    jobs = [job for job in DAILY_JOBS if job.dataset in arguments.only]
    run_daily_jobs(spark, settings, jobs, arguments.days).show(truncate=False)


def _stream(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    run_concurrently(
        [STREAM_JOBS[name](spark, settings) for name in dict.fromkeys(arguments.only)]
    )


def _replay(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    worker = STREAM_JOBS[arguments.worker](spark, settings)
    missed = worker.ledger.replayable(Tables(spark, settings.data_dir), worker.topic)
    print(publish_replay_messages(missed, f"{worker.folder}/replay").folder())


def _backfill(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    print(export_backfill(spark, settings, arguments.topic, arguments.kind).folder())


def _import(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    counts = import_collection(
        spark, settings, arguments.collection, arguments.lines, arguments.merge
    )
    rejected_count = counts.without_id + counts.damaged_lines
    print(f"{counts.documents} documents imported, {rejected_count} lines set aside")


def _erase(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    requests = spark.read.text(arguments.users).selectExpr("trim(value) AS user_id")
    tables = Tables(spark, settings.data_dir)
    with scratch_space(spark):
        print(
            erase_users(
                tables, requests.filter("user_id != ''"), settings.output_dir
            ).folder()
        )


def _query(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    query = get_all_queries()[arguments.name]
    options = _parse_query_options(query, settings, arguments.set)
    export = Export(spark, f"{settings.output_dir}/results/{arguments.name}")
    with scratch_space(spark):
        export.replace(query(spark, settings.data_dir, **options), arguments.format)
    print(export.folder())


def _superseded(
    spark: SparkSession, _settings: Settings, arguments: argparse.Namespace
) -> None:
    for folder in PublishedFolder(spark, arguments.folder).superseded_folders():
        print(folder)


def _parse_query_options(
    query: Query, settings: Settings, assignments: Sequence[str]
) -> dict[str, object]:
    """Build the query's keyword arguments from settings and `name=value` date or number options."""
    parameters = inspect.signature(query).parameters
    shared_options = {"site": settings.site, "output_dir": settings.output_dir}
    options = {
        name: value for name, value in shared_options.items() if name in parameters
    }
    parsers = {
        name: _OPTION_PARSERS.get(param.annotation)
        for name, param in parameters.items()
    }
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if not parsers.get(name):
            valid_options = (
                ", ".join(name for name, parse in parsers.items() if parse) or "nothing"
            )
            raise SystemExit(
                f"{query.__name__} has no option {name!r}; it takes {valid_options}"
            )
        options[name] = parsers[name](raw_value)
    return options


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--settings", required=True, type=_settings, help="a TOML file"
        )
        subparser.set_defaults(run=handler)
        return subparser

    datasets = [job.dataset for job in DAILY_JOBS]
    daily = add_command("daily", _daily, "reload and export the daily data sets")
    daily.add_argument("--only", nargs="+", choices=datasets, default=datasets)
    daily.add_argument(
        "--days", type=Interval.from_label, help="only these: 2024-04-01_2024-06-30"
    )

    stream = add_command(
        "stream", _stream, "run the four workers, or the given stream jobs"
    )
    workers = [worker.name for worker in WORKERS]
    stream.add_argument("--only", nargs="+", choices=STREAM_JOBS, default=workers)

    replay = add_command(
        "replay", _replay, "write again the messages that came before their document"
    )
    replay.add_argument("worker", choices=workers)

    backfill = add_command(
        "backfill", _backfill, "write a worker's messages for all submissions"
    )
    backfill.add_argument("topic", choices=TOPICS)
    backfill.add_argument("kind", choices=(ANSWERS, EVIDENCE))

    load = add_command(
        "import", _import, "fill an input table from exported JSON documents"
    )
    load.add_argument("collection", choices=COLLECTIONS)
    load.add_argument(
        "lines", help="a file or folder with one document or result page per line"
    )
    load.add_argument(
        "--merge", action="store_true", help="keep the documents that aren't exported"
    )

    erase = add_command(
        "erase", _erase, "take users out of the input tables and list their files"
    )
    erase.add_argument("users", help="a file or folder with one user id per line")

    superseded = add_command(
        "superseded", _superseded, "list old loads that are safe to remove"
    )
    superseded.add_argument(
        "folder", help="a folder with manifests, while no job writes to it"
    )

    query = add_command("query", _query, "run a query and publish its result")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    query.add_argument("--format", choices=("parquet", "json"), default="parquet")
    return parser
