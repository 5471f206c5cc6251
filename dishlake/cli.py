"""Spark jobs for food-delivery marketplace data."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dishlake.defaults import SEED
from dishlake.generation.database import generate_database
from dishlake.generation.marketplace import generate
from dishlake.generation.starter import build_starter_catalog
from dishlake.integrity.deletes import CHANGES, delete_rows
from dishlake.integrity.repair import repair_store
from dishlake.jobs import discover_jobs
from dishlake.loading import bulk, transfer
from dishlake.loading.catalog import read_catalog_files
from dishlake.loading.importing import store_import
from dishlake.loading.reset import reset_database, reset_store
from dishlake.parallel import JobsFailed
from dishlake.reports.sets import REPORT_SETS, run_report_sets
from dishlake.schema import LOAD_RECORD_SCHEMA, TABLES
from dishlake.session import build_session
from dishlake.sources.database import Database
from dishlake.sources.database_tables import create_schema
from dishlake.sources.store import Store, is_store
from dishlake.streaming.runner import Pace

Arguments = argparse.Namespace

# Parsers for job parameters, keyed by type annotation. Other types are passed as strings.
_VALUE_PARSERS: dict[str, Callable[[str], object]] = {
    "bool": lambda text: {"true": True, "false": False}[text],
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "timedelta": lambda seconds: timedelta(seconds=float(seconds)),
    "Iterable[int]": lambda text: [int(part) for part in text.split(",")],
    "Iterable[str]": lambda text: text.split(","),
    "Pace": lambda interval: Pace(every=interval),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dishlake").setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = arguments.action(spark or build_session(arguments.master), arguments)
    except JobsFailed as exc:
        for name, error in exc.failures.items():
            print(f"{name}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(arguments.show, truncate=40)
    return 0


def _cmd_import(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create a store from an export."""
    return store_import(spark, arguments.export, arguments.store)


def _cmd_generate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Add synthetic data to all tables of a store, creating the store if needed."""
    return generate(
        Store(spark, arguments.store), *_get_generation_args(spark, arguments)
    )


def _cmd_reset(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Truncate all tables of a store, keeping its schemas and id sequences."""
    return reset_store(_open_existing_store(spark, arguments.store))


def _cmd_repair(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create a store that satisfies all constraints, quarantining invalid rows."""
    repairs_df = repair_store(spark, arguments.source, arguments.output)
    return repairs_df.groupBy("table_name", "outcome").count().orderBy(1, 2)


def _cmd_list_unused(spark: SparkSession, arguments: Arguments) -> None:
    """List a store's unreferenced directories, for a retention job to remove."""
    for folder in _open_existing_store(spark, arguments.store).unlisted_folders():
        print(folder)


def _cmd_load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Bulk-load raw records into a store, applying each batch atomically."""
    store = _open_existing_store(spark, arguments.store)
    records = spark.read.schema(LOAD_RECORD_SCHEMA).parquet(arguments.records)
    bulk.load_records(store, records, load_time=arguments.now)
    grouped_loads = bulk.build_load_report(store).groupBy("target_table", "accepted")
    records = (F.sum(name).alias(name) for name in ("records", "late_records"))
    return grouped_loads.agg(count("*").alias("loads"), *records).orderBy(1, 2)


def _cmd_delete(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create a store with a table's matching rows deleted, cascading to dependent rows."""
    conditions = {arguments.table: arguments.where}
    store = delete_rows(spark, arguments.source, conditions, arguments.output)
    return store.read(CHANGES).groupBy("table_name", "action").count().orderBy(1, 2)


def _cmd_reports(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish the standard report sets."""
    source = arguments.source
    output = arguments.output
    return run_report_sets(spark, source, output, arguments.as_of, arguments.sets)


def _cmd_create_database(spark: SparkSession, arguments: Arguments) -> None:
    """Create any missing tables in a PostgreSQL database, with their constraints."""
    create_schema(spark, _get_database(arguments))


def _cmd_generate_database(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Add synthetic data to all tables of a PostgreSQL database."""
    return generate_database(
        _get_database(arguments), *_get_generation_args(spark, arguments)
    )


def _cmd_reset_database(spark: SparkSession, arguments: Arguments) -> None:
    """Delete all rows of a PostgreSQL database, keeping its tables and id sequences."""
    reset_database(spark, _get_database(arguments))


def _cmd_to_database(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Repair all tables and load them into a PostgreSQL database."""
    transfer.export_to_database(
        spark, arguments.source, _get_database(arguments), arguments.repaired
    )
    return transfer.describe_database(spark, _get_database(arguments))


def _cmd_from_database(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create a store from the tables of a PostgreSQL database."""
    return transfer.import_from_database(
        _get_database(arguments), Store(spark, arguments.store)
    )


def _cmd_run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run one of the jobs listed by `jobs`."""
    job = discover_jobs().get(arguments.job) or sys.exit(
        f"there is no job {arguments.job}"
    )
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    for name, _, raw_value in (
        setting.partition("=") for setting in arguments.settings
    ):
        if name not in job_params:
            sys.exit(
                f"{arguments.job} takes {', '.join(list(job_params)[2:]) or 'no parameters'}"
            )
        parse = _VALUE_PARSERS.get(
            str(job_params[name].annotation).removesuffix(" | None"), str
        )
        job_kwargs[name] = parse(raw_value)
    result = job(spark, arguments.source, **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
        return spark.read.parquet(arguments.save)
    return result


def _open_existing_store(spark: SparkSession, location: str) -> Store:
    if not is_store(spark, location):
        sys.exit(f"there is no store at {location}")
    return Store(spark, location)


def _get_generation_args(spark: SparkSession, arguments: Arguments) -> tuple:
    path = arguments.catalogs
    catalogs = read_catalog_files(spark, path) if path else build_starter_catalog(spark)
    return catalogs, arguments.size, arguments.seed, arguments.reset, arguments.now


def _get_database(arguments: Arguments) -> Database:
    password = os.environ.get("PGPASSWORD")
    return Database.postgres(
        arguments.address, arguments.database, arguments.user, password
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dishlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` can run.")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("import", _cmd_import, "export", "store")
    add_command("reset", _cmd_reset, "store")
    add_command("repair", _cmd_repair, "source", "output")
    add_command("unused", _cmd_list_unused, "store")

    def add_db_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, *positionals)
        subparser.epilog = (
            "The password is read from the environment variable PGPASSWORD."
        )
        subparser.add_argument("--address", required=True, help="host:port")
        subparser.add_argument("--database", required=True)
        subparser.add_argument("--user", required=True)
        return subparser

    add_db_command("create-database", _cmd_create_database)
    add_db_command("reset-database", _cmd_reset_database)
    add_db_command("from-database", _cmd_from_database, "store")
    export_parser = add_db_command("to-database", _cmd_to_database, "source")
    export_parser.add_argument(
        "--repaired", help="a folder in which to keep the repaired store"
    )

    gen_parsers = (
        add_command("generate", _cmd_generate, "store"),
        add_db_command("generate-database", _cmd_generate_database),
    )
    for gen_parser in gen_parsers:
        gen_parser.add_argument(
            "--size", type=int, default=1000, help="units of 50 users, 300 orders"
        )
        gen_parser.add_argument("--seed", type=int, default=SEED)
        gen_parser.add_argument(
            "--reset", action="store_true", help="empty all tables first"
        )
        gen_parser.add_argument(
            "--catalogs", help="JSON catalogue files; default: a built-in one"
        )
    for command_parser in (
        *gen_parsers,
        add_command("load", _cmd_load, "records", "store"),
    ):
        command_parser.add_argument(
            "--now", type=datetime.fromisoformat, default=datetime.now()
        )

    delete_parser = add_command("delete", _cmd_delete, "source", "output")
    delete_parser.add_argument("--table", required=True, choices=TABLES)
    delete_parser.add_argument(
        "--where", required=True, help="a SQL condition on the table's columns"
    )

    reports_parser = add_command("reports", _cmd_reports, "source", "output")
    reports_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )
    reports_parser.add_argument(
        "--sets", type=int, nargs="+", choices=REPORT_SETS, default=REPORT_SETS
    )

    run_parser = add_command("run", _cmd_run, "job", "source")
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    return parser
