"""The command line: ``python -m feedloom COMMAND ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog import discover_queries
from feedloom.plans import (
    imports,
    integration,
    maintenance,
    publishing,
    repair,
    retries,
    setup,
)
from feedloom.schemas import SOURCES, STAGING_TABLES, SURVEY, TABLE_SCHEMAS, WEB
from feedloom.session import build_session
from feedloom.sources.large_files import split_csv_files, split_json_lines
from feedloom.sources.store import Store
from feedloom.sources.tables import read_staging
from feedloom.streaming.inbox import Pace
from feedloom.streaming.loading import start_import

Options = argparse.Namespace


def _setup(spark: SparkSession, options: Options) -> None:
    """Create a store and fill its product catalogue."""
    catalogue = spark.read.schema(TABLE_SCHEMAS["products"]).parquet(options.catalogue)
    setup.create_feedback_store(Store(spark, options.store), catalogue)


def _import(spark: SparkSession, options: Options) -> DataFrame | None:
    """Import survey, web and external files, and show the counts."""
    feeds = {
        source: getattr(options, source)
        for source in SOURCES
        if getattr(options, source)
    }
    if options.large_survey:
        feeds[SURVEY] = split_csv_files(spark, options.large_survey)
    if options.web_lines:
        feeds[WEB] = split_json_lines(spark, options.web_lines)
    if not feeds:
        raise SystemExit("Name at least one feed to import")
    store = Store(spark, options.store)
    before = store.snapshot()
    options.job(store, feeds, options.load_date)
    after = store.snapshot()
    return (
        after.written_since(before, "import_stats")
        if after.version > before.version
        else None
    )


def _retry(spark: SparkSession, options: Options) -> DataFrame:
    """Load the held records whose customers have become known, and show the counts."""
    retried = retries.retry_held_records(Store(spark, options.store), options.load_date)
    return retried.groupBy("source", "outcome").count()


def _watch(spark: SparkSession, options: Options) -> None:
    """Import file tables as they arrive in inbox folders, resuming where the last run stopped."""
    inboxes = {
        source: getattr(options, source)
        for source in SOURCES
        if getattr(options, source)
    }
    if not inboxes:
        raise SystemExit("Name at least one inbox to watch")
    start_import(
        Store(spark, options.store), inboxes, pace=Pace(options.every)
    ).awaitTermination()


def _stage(spark: SparkSession, options: Options) -> None:
    """Bulk-load survey files, unchecked, into the store's staging table."""
    imports.stage_survey_files(Store(spark, options.store), options.survey)


def _integrate(spark: SparkSession, options: Options) -> None:
    """Add staged rows to customers and reviews, without checking for duplicates."""
    store = Store(spark, options.store)
    if options.staging:
        staging = read_staging(spark, options.staging)
    else:
        staging = {
            source: store.read(table) for source, table in STAGING_TABLES.items()
        }
    print(options.job(store, staging, options.load_date).status)


def _clean(spark: SparkSession, options: Options) -> None:
    """Fill in missing regions, clamp ratings and trim comments."""
    maintenance.clean_tables(Store(spark, options.store))


def _repair(spark: SparkSession, options: Options) -> DataFrame:
    """Make the tables keep their constraints, quarantine what cannot, and show the counts."""
    return (
        repair.repair_store(Store(spark, options.store))
        .groupBy("table_name", "outcome")
        .count()
    )


def _unify(spark: SparkSession, options: Options) -> None:
    """Give each category and source one spelling, and save the reports that group by them."""
    print(
        *maintenance.unify_categories_and_sources(Store(spark, options.store)), sep="\n"
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge small appends, and list the folders that no table uses any more."""
    store = Store(spark, options.store)
    maintenance.compact(store)
    print(*store.unused_folders(), sep="\n")


def _publish(spark: SparkSession, options: Options) -> None:
    """Save the analysis reports and the integrity audit."""
    print(
        *publishing.publish_analysis_reports(
            Store(spark, options.store), options.reports
        ),
        sep="\n",
    )


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over a store's tables and the four views."""
    store = Store(spark, options.store)
    state = store.snapshot()
    for name in state.tables:
        state.read(name).createOrReplaceTempView(name)
    setup.register_views(store)
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return discover_queries()[options.name](spark, options.data_dir)


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _add_load_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_job_options(
    parser: argparse.ArgumentParser, default: Callable, others: dict[str, Callable]
) -> None:
    """Add the load date, and flags that each choose another job than the default."""
    _add_load_date(parser)
    parser.set_defaults(job=default)
    choice = parser.add_mutually_exclusive_group()
    for flag, job in others.items():
        choice.add_argument(
            flag,
            dest="job",
            action="store_const",
            const=job,
            help=_docstring_summary(job),
        )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    survey = parser.add_mutually_exclusive_group()
    web = parser.add_mutually_exclusive_group()
    survey.add_argument("--survey", help="a folder of CSV files")
    survey.add_argument(
        "--large-survey", help="a folder of CSV files too large for one task each"
    )
    web.add_argument("--web", help="a folder of files that each hold a JSON array")
    web.add_argument("--web-lines", help="a folder of JSON Lines files of any size")
    parser.add_argument("--external", help="a folder of XML files")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedloom", description="Load and analyse customer feedback."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    command(_setup, "store", "catalogue")
    importer = command(_import, "store")
    _add_feed_options(importer)
    other_imports = {
        "--lenient": imports.ingest_lenient,
        "--resumable": imports.ingest_resumable,
        "--hold": imports.ingest_holding,
    }
    _add_job_options(importer, imports.ingest_strict, other_imports)
    _add_load_date(command(_retry, "store"))
    watcher = command(_watch, "store", *(f"--{source}" for source in SOURCES))
    watcher.add_argument(
        "--every", help='such as "10 minutes"; without it, stop when nothing is waiting'
    )
    command(_stage, "store", "survey")
    integrator = command(_integrate, "store")
    integrator.add_argument(
        "--staging", help="a folder of staging tables to use instead of the store's own"
    )
    append_only = {"--append-only": integration.integrate_all_sources}
    _add_job_options(integrator, integration.integrate_staged_feedback, append_only)
    command(_clean, "store")
    command(_repair, "store")
    command(_unify, "store")
    command(_compact, "store")
    command(_publish, "store", "reports")
    command(_sql, "store", "statement")
    querier = command(_query)
    querier.add_argument("name", choices=discover_queries(), metavar="name")
    querier.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return
    logging.basicConfig()
    logging.getLogger("feedloom").setLevel(logging.INFO)
    result = options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=80)
