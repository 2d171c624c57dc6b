"""Run the lakehouse's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakeloom.assistant.answers import answer_questions
from lakeloom.assistant.vocabulary import STARTER_QUESTIONS
from lakeloom.audit.inventory import row_and_sales_totals, row_counts
from lakeloom.errors import LakeloomError, StorageError
from lakeloom.ingest.full_copy import TRANSACTIONAL_TABLES, full_load, build_load_report
from lakeloom.ingest.incremental_copy import copy_nightly_runs
from lakeloom.ingest.landing import land_snapshot
from lakeloom.ingest.synthetic import SyntheticSnapshot
from lakeloom.medallion import gold
from lakeloom.metrics.model import MetricModel
from lakeloom.plans.build import (
    BRONZE_TABLES,
    GOLD_TABLES,
    SILVER_TABLES,
    build_stages,
    run_build,
)
from lakeloom.plans.refresh import run_refresh
from lakeloom.plans.stages import STAGE_SECONDS, run_stages
from lakeloom.registry import get_all_queries
from lakeloom.reports.pages import PAGES
from lakeloom.security.owners import USER, AccountOwnerRole
from lakeloom.security.policy import (
    PERSONAS,
    STATIC_ROLE,
    US_ONLY,
    Access,
    SecuredTables,
)
from lakeloom.session import build_session
from lakeloom.sources import TableSource
from lakeloom.sources.extract import Extract
from lakeloom.sources.jdbc import JdbcSource, RangePartitionSpec
from lakeloom.sources.lakehouse import Lakehouse
from lakeloom.sources.schemas import BRONZE
from lakeloom.streaming.jobs import LIVE_TABLES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_STAGE_TABLES = {"Silver": SILVER_TABLES, "Gold": GOLD_TABLES}
_PERSONAS = {
    **{persona: Access.of_roles([persona]) for persona in PERSONAS},
    STATIC_ROLE: US_ONLY,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 after printing the error to stderr."""
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        for name, query in get_all_queries().items():
            print(f"{name:36}{_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakeloom").setLevel(logging.INFO)
    try:
        result_df = options.command(build_session(), options)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(options.rows, truncate=False)
    except (LakeloomError, PySparkException) as exc:
        # Print only the first line: Spark appends the query plan, which must not leak for secured views.
        print(f"lakeloom: {str(exc).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _seed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Seed an empty Bronze layer with synthetic data for a dry run."""
    lakehouse = _open_lakehouse(spark, options)
    if not options.replace and any(map(lakehouse.bronze.holds, BRONZE)):
        raise StorageError(
            f"{lakehouse.bronze.root} already holds data. Pass --replace to overwrite it."
        )
    land_snapshot(
        SyntheticSnapshot(spark, options.customers, options.orders, options.tickets),
        lakehouse.bronze,
    )
    return row_counts(lakehouse.read_all(BRONZE_TABLES))


def _copy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load transactional tables into Bronze, in full or incrementally from the high-water mark."""
    source = Extract(spark, options.extract, stored_types=True)
    bronze = _open_lakehouse(spark, options).bronze
    if options.extract.startswith("jdbc:"):
        partition_specs = {
            table: RangePartitionSpec(column, lower, upper, int(num_partitions))
            for table, column, lower, upper, num_partitions in options.split
        }
        source = JdbcSource(
            spark,
            options.extract,
            partition_specs,
            _read_properties(options.connection),
        )
    if not options.incremental:
        return build_load_report(bronze, full_load(source, bronze, options.tables))
    for table in options.tables:
        copy_nightly_runs(source, table, bronze.keyed(table))
    return row_counts({table: bronze.read(table) for table in options.tables})


def _link(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Link a CSV folder or a streaming job's table into a layer without copying it."""
    lakehouse = _open_lakehouse(spark, options)
    lakehouse.link(options.table, options.target)
    return lakehouse.read(options.table)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build Silver and Gold from Bronze."""
    lakehouse = _open_lakehouse(spark, options)
    if options.only:
        run_stages(
            spark,
            {options.only: build_stages(lakehouse)[options.only]},
            options.stage_seconds or None,
        )
        return row_counts(lakehouse.read_all(_STAGE_TABLES[options.only]))
    snapshot = (
        Extract(spark, options.snapshot, stored_types=True)
        if options.snapshot
        else None
    )
    run_build(lakehouse, snapshot, options.stage_seconds or None)
    return row_counts(lakehouse.read_all(BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply change feeds and incremental loads to Bronze, then rebuild Silver and Gold."""
    lakehouse = _open_lakehouse(spark, options)
    run_refresh(
        lakehouse,
        Extract(spark, options.extract),
        options.regions,
        options.stage_seconds or None,
    )
    return row_and_sales_totals(lakehouse.read_all(SILVER_TABLES + GOLD_TABLES))


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job that keeps a table up to date."""
    job = LIVE_TABLES[options.table](Extract(spark, options.extract), options.folder)
    job.follow(options.every).awaitTermination()
    return job.table.read()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute one report visual from the stored Gold tables."""
    visual = next(
        page[options.visual] for page in PAGES.values() if options.visual in page
    )
    filters: dict[str, list[str]] = {}
    for column, value in options.where:
        filters.setdefault(column, []).append(value)
    return visual.compute(
        MetricModel(_open_gold(spark, options)), {visual.table: filters}
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL on the stored Gold tables: sales_summary, customer_360 and executive_kpis."""
    tables = _open_gold(spark, options)
    for table in gold.TABLES:
        tables.read(table).createOrReplaceTempView(table)
    return spark.sql(options.statement)


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a user's free-text questions from the stored Gold tables."""
    source = Extract(spark, options.extract)
    question_rows = [
        (options.user, question) for question in options.questions or STARTER_QUESTIONS
    ]
    questions_df = spark.createDataFrame(question_rows, [USER, "question"])
    tables = _open_lakehouse(spark, options).gold
    answers_df = answer_questions(
        questions_df,
        tables,
        source.read("role_members"),
        source.read("account_owner_map"),
    )
    return answers_df.drop(USER).orderBy("question", "measure", "rank_no")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query directly on an extract."""
    return get_all_queries()[options.query](spark, options.extract)


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List folders no longer referenced by any table, for the storage retention job."""
    lakehouse = _open_lakehouse(spark, options)
    tables = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
    folders = [
        (table, folder)
        for table in tables
        for folder in lakehouse.superseded_folders(table)
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")


def _read_properties(path: str | None) -> dict[str, str]:
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    return dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )


def _open_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse.under(spark, options.root, options.format)


def _open_gold(spark: SparkSession, options: argparse.Namespace) -> TableSource:
    roles = [_PERSONAS[options.persona]] if options.persona else []
    if options.user:
        user, extract_path = options.user
        roles.append(
            AccountOwnerRole(
                Extract(spark, extract_path).read("account_owner_map"), user
            )
        )
    return SecuredTables(_open_lakehouse(spark, options).gold, roles)


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    output_args, storage_args, extract_args, stage_args, security_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to print without --output"
    )
    storage_args.add_argument(
        "root", help="the folder that holds the layers bronze, silver and gold"
    )
    storage_args.add_argument(
        "--format", default="parquet", help="the table format of the layers"
    )
    extract_args.add_argument("extract", help="the folder of the source tables")
    stage_args.add_argument(
        "--stage-seconds",
        type=float,
        default=STAGE_SECONDS,
        help="time limit per stage, 0 for none",
    )
    security_args.add_argument(
        "--persona",
        choices=_PERSONAS,
        help="see only what this persona or static role may see",
    )
    security_args.add_argument(
        "--user",
        nargs=2,
        metavar=("NAME", "EXTRACT"),
        help="see only this user's accounts in the extract's owner map",
    )

    parser = argparse.ArgumentParser(prog="lakeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, output_args], help=_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    seed_parser = add_command("seed", _seed, storage_args)
    for entity in ("customers", "orders", "tickets"):
        seed_parser.add_argument(
            f"--{entity}",
            type=int,
            default=getattr(SyntheticSnapshot, entity),
            help=f"how many {entity}",
        )
    seed_parser.add_argument(
        "--replace", action="store_true", help="overwrite what Bronze holds"
    )

    copy_parser = add_command("copy", _copy, storage_args)
    copy_parser.add_argument(
        "extract",
        help="the folder of the source tables, or the JDBC URL of their database",
    )
    copy_parser.add_argument(
        "--connection",
        help="a file of key=value lines for the connection, such as user and password",
    )
    copy_parser.add_argument(
        "--split",
        nargs=5,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "LOW", "HIGH", "PARTS"),
        help="read a database table in parallel, in ranges of a column",
    )
    copy_parser.add_argument(
        "--tables",
        nargs="+",
        choices=TRANSACTIONAL_TABLES,
        default=TRANSACTIONAL_TABLES,
    )
    copy_parser.add_argument(
        "--incremental",
        action="store_true",
        help="work through the nightly runs that are still to do",
    )

    link_parser = add_command("link", _link, storage_args)
    link_parser.add_argument(
        "table", choices=BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
    )
    link_parser.add_argument("target", help="the folder that holds the data")

    build_group = add_command(
        "build", _build, storage_args, stage_args
    ).add_mutually_exclusive_group()
    build_group.add_argument(
        "--only",
        choices=_STAGE_TABLES,
        help="run one stage, such as the one that failed",
    )
    build_group.add_argument(
        "--snapshot", help="first replace Bronze by the snapshot tables of this extract"
    )

    refresh_parser = add_command(
        "refresh", _refresh, storage_args, extract_args, stage_args
    )
    refresh_parser.add_argument(
        "regions", help="the CSV folder of the regions, which is read in place"
    )

    stream_parser = add_command("stream", _stream, extract_args)
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "folder", help="where the job keeps its table and checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '30 seconds', and not just catch up",
    )

    report_parser = add_command("report", _report, storage_args, security_args)
    report_parser.add_argument(
        "visual", choices=sorted({name for page in PAGES.values() for name in page})
    )
    report_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )

    sql_parser = add_command("sql", _sql, storage_args, security_args)
    sql_parser.add_argument("statement")

    ask_parser = add_command("ask", _ask, storage_args, extract_args)
    ask_parser.add_argument("user", help="the asker's principal name")
    ask_parser.add_argument(
        "questions", nargs="*", help="by default, the starter questions"
    )

    add_command("superseded", _list_superseded, storage_args)

    query_parser = add_command("query", _query, extract_args)
    query_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="query",
        help="one of the names that 'list' shows",
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
