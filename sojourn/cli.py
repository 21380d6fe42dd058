"""Command-line interface with one subcommand per job, for cron or any other scheduler.

A command exits with status 1 if its job or audit fails. Any interrupted job can be rerun.
"""

import argparse
import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sojourn import schemas
from sojourn.errors import SojournError
from sojourn.plans import (
    build,
    changes,
    maintenance,
    marts,
    refresh,
    relational,
    replication,
)
from sojourn.plans.purge import purge_deleted_sessions
from sojourn.quality.audit import audit_replica
from sojourn.runtime import build_session
from sojourn.sources import documents
from sojourn.sources.database import Database
from sojourn.sources.stored import StoredTable
from sojourn.sources.synthetic import generate_sessions
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming import activity, intake, runner
from sojourn.streaming import replication as streams

log = logging.getLogger(__name__)

_QUERY_PACKAGES = ("plans", "quality", "streaming", "analytics", "models")

_STREAMS = {
    "changes": (streams.follow_changes, schemas.CHANGES),
    "changes-into-marts": (streams.follow_changes_into_marts, schemas.CHANGES),
    "collection": (streams.follow_collection, schemas.SESSIONS),
    "intake": (intake.follow_export, schemas.LINES),
    "device-windows": (activity.follow_device_windows, schemas.SESSIONS),
    "user-activity": (activity.follow_user_activity, schemas.SESSIONS),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in the ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"sojourn.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.collection)


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    options = dict(args.option)
    df = documents.read_collection(
        spark, args.source, args.format, args.schema, options
    )
    return (
        documents.with_insertion_seq(df)
        if args.order_by_id
        else documents.require_seq(df)
    )


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    read = (
        documents.read_numbered_lines if args.numbered else documents.read_plain_lines
    )
    return read(spark, args.source)


def _load_options(args: Namespace) -> dict[str, str | bool]:
    return {"key": args.key_field, "date_field": args.date_field, "strict": args.strict}


def seed(spark: SparkSession, args: Namespace) -> None:
    """Append synthetic sessions to a collection."""
    df = generate_sessions(
        spark, args.year, args.count, args.users, args.seed, args.first_seq
    )
    documents.append_to_collection(df, args.target, args.format, dict(args.option))


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Upsert a full collection into the replica and audit it."""
    report = replication.replicate_collection(
        _read_source(spark, args), _create_warehouse(spark, args), **_load_options(args)
    )
    print(report)
    report.audit.require_passed()


def replicate_export(spark: SparkSession, args: Namespace) -> None:
    """Upsert a schemaless JSON-lines export into the replica and audit it."""
    options = {**_load_options(args), "native_dates": args.native_dates}
    report = replication.replicate_export(
        _read_export(spark, args), _create_warehouse(spark, args), **options
    )
    print(report)
    report.audit.require_passed()


def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Upsert change feed batches into the replica and audit it."""
    changes_df = _read_source(spark, args)
    warehouse = _create_warehouse(spark, args)
    if args.strict:
        print(
            *replication.load_batches_strictly(changes_df, warehouse.replica), sep="\n"
        )
    else:
        print(replication.apply_changes(changes_df, warehouse))
    audit_replica(warehouse).require_passed()


def build_all(spark: SparkSession, args: Namespace) -> None:
    """Replicate a collection, audit the replica and refresh both marts."""
    report = build.build_warehouse(
        _read_source(spark, args), _create_warehouse(spark, args), args.strict
    )
    print(report)
    report.audit.require_passed()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit every monthly partition of the replica."""
    result = audit_replica(_create_warehouse(spark, args), everything=True)
    print(result)
    result.require_passed()


def daily_mart(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily mart from the full replica."""
    warehouse = _create_warehouse(spark, args)
    marts.update_daily_mart(warehouse.replica.read(), warehouse.daily_mart, args.strict)


def device_mart(spark: SparkSession, args: Namespace) -> None:
    """Recompute the device mart from the full replica."""
    warehouse = _create_warehouse(spark, args)
    marts.update_device_mart(warehouse.replica.read(), warehouse.device_mart)


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh both marts from changes to the replica."""
    print("changed months:", *refresh.refresh_marts(_create_warehouse(spark, args)))


def db_replicate(spark: SparkSession, args: Namespace) -> None:
    """Upsert a full collection into a database's monthly tables and audit them."""
    database = Database.from_environment(spark)
    report = relational.replicate_collection(
        _read_source(spark, args), database, args.collection, **_load_options(args)
    )
    print(report)
    report.audit.require_passed()


def db_replicate_export(spark: SparkSession, args: Namespace) -> None:
    """Upsert a schemaless JSON-lines export into a database's monthly tables and audit them."""
    database = Database.from_environment(spark)
    options = {**_load_options(args), "native_dates": args.native_dates}
    report = relational.replicate_export(
        _read_export(spark, args), database, args.collection, **options
    )
    print(report)
    report.audit.require_passed()


def db_apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Upsert change feed batches into a database's monthly tables and audit them."""
    database = Database.from_environment(spark)
    report = relational.replicate_batches(
        _read_source(spark, args), database, args.collection
    )
    print(report)
    report.audit.require_passed()


def db_audit(spark: SparkSession, args: Namespace) -> None:
    """Audit a database's monthly tables and write the findings to the same database."""
    result = relational.audit_database(
        Database.from_environment(spark), args.collection
    )
    print(
        result,
        f"findings are in {relational.findings_table_name(args.collection)}",
        sep="\n",
    )
    result.require_passed()


def db_marts(spark: SparkSession, args: Namespace) -> None:
    """Recompute both marts inside a database."""
    relational.update_marts(Database.from_environment(spark), args.collection)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in a landing directory."""
    job, schema = _STREAMS[args.job]
    stream_df = documents.require_seq(
        runner.read_landing(spark, args.source, schema, args.format)
    )
    trigger_interval = None if args.until_done else args.every
    job(stream_df, _create_warehouse(spark, args), trigger_interval).awaitTermination()


def history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the session version history table from a change feed."""
    changes.write_history(_read_source(spark, args), _create_warehouse(spark, args))


def unpack(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the typed copy of the replica."""
    warehouse = _create_warehouse(spark, args)
    maintenance.write_typed_sessions(warehouse.replica.read(), warehouse)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the replica and move each session to its correct monthly partition."""
    print(maintenance.repair_replica(_create_warehouse(spark, args)))


def purge(spark: SparkSession, args: Namespace) -> None:
    """Purge sessions deleted at the source from the replica and both marts."""
    if superseded_files := purge_deleted_sessions(
        _read_source(spark, args), _create_warehouse(spark, args)
    ):
        log.warning(
            "the erasure is complete once the superseded files below are removed"
        )
        print(*superseded_files, sep="\n")


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy a directory of monthly Parquet tables into the replica."""
    maintenance.migrate_monthly_tables(args.source, _create_warehouse(spark, args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table's small files and merge in its corrections."""
    table = StoredTable.open(spark, args.table)
    print(*maintenance.compact(table, args.file_megabytes * 2**20), sep="\n")


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the files that a stored table no longer references."""
    for file in StoredTable.open(spark, args.table).superseded_files():
        print(file)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a stored table, or export it as plain Parquet."""
    _write_or_show(StoredTable.open(spark, args.table).read(), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a quality check, report, model or trial run of a job on an extract directory."""
    _write_or_show(named_queries()[args.name](spark, args.source), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _argument_parser(*names: str, **options) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **options)
    return parser


def _commands() -> dict[Callable, list[argparse.ArgumentParser]]:
    """Map each command handler to the parent parsers that define its arguments."""
    source = _argument_parser("--source", required=True, help="the folder to read")
    collection = _argument_parser(
        "--collection", default=schemas.COLLECTION, help="names the replica"
    )
    warehouse = [
        _argument_parser("--target", required=True, help="the warehouse folder"),
        collection,
    ]
    table = _argument_parser(
        "--table", required=True, help="the folder of a stored table"
    )
    output = _argument_parser(
        "--output", help="write all rows to this new Parquet folder"
    )
    strict = _argument_parser(
        "--strict", action="store_true", help="fail on bad rows before writing"
    )
    fields = [
        _argument_parser("--key-field", default=schemas.KEY_FIELD),
        _argument_parser("--date-field", default=schemas.DATE_FIELD),
    ]
    export = [
        source,
        _argument_parser(
            "--numbered", action="store_true", help="lines hold seq and doc"
        ),
        _argument_parser(
            "--native-dates", action="store_true", help="read $date objects as times"
        ),
    ]
    storage = [
        _argument_parser(
            "--format",
            default="json",
            help="json, parquet, or a connector such as mongodb",
        ),
        _argument_parser(
            "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        ),
    ]

    def typed_source_args(schema: str) -> list[argparse.ArgumentParser]:
        return [
            _argument_parser(
                "--source", help="the folder to read, unless a connector's options say"
            ),
            _argument_parser(
                "--schema", default=schema, help="the source's columns, as DDL"
            ),
            _argument_parser(
                "--order-by-id", action="store_true", help="for a source without seq"
            ),
            *storage,
        ]

    return {
        seed: [
            _argument_parser(
                "--target",
                help="the collection's folder, unless a connector's options say",
            ),
            _argument_parser("--count", type=int, default=1000),
            _argument_parser("--users", type=int, default=100),
            _argument_parser("--year", type=int, default=date.today().year),
            _argument_parser("--seed", type=int, default=0),
            _argument_parser(
                "--first-seq",
                type=int,
                default=time.time_ns(),
                help="default: the clock",
            ),
            *storage,
        ],
        replicate: [*typed_source_args(schemas.SESSIONS), *warehouse, *fields, strict],
        replicate_export: [*export, *warehouse, *fields, strict],
        apply_changes: [*typed_source_args(schemas.CHANGES), *warehouse, strict],
        build_all: [*typed_source_args(schemas.SESSIONS), *warehouse, strict],
        audit: warehouse,
        daily_mart: [*warehouse, strict],
        device_mart: warehouse,
        refresh_marts: warehouse,
        db_replicate: [
            *typed_source_args(schemas.SESSIONS),
            collection,
            *fields,
            strict,
        ],
        db_replicate_export: [*export, collection, *fields, strict],
        db_apply_changes: [*typed_source_args(schemas.CHANGES), collection],
        db_audit: [collection],
        db_marts: [collection],
        stream: [
            _argument_parser("job", choices=_STREAMS),
            source,
            _argument_parser("--format", default="json", choices=("json", "parquet")),
            _argument_parser("--every", default=runner.EVERY_FIVE_MINUTES),
            _argument_parser(
                "--until-done",
                action="store_true",
                help="stop when the input is used up",
            ),
            *warehouse,
        ],
        history: [*typed_source_args(schemas.CHANGES), *warehouse],
        unpack: warehouse,
        repair: warehouse,
        purge: [*typed_source_args(schemas.SESSIONS), *warehouse],
        migrate: [source, *warehouse],
        compact: [
            table,
            _argument_parser(
                "--file-megabytes",
                type=int,
                default=maintenance.TARGET_FILE_BYTES // 2**20,
            ),
        ],
        superseded: [table],
        show: [table, output],
        query: [
            _argument_parser("name", choices=sorted(named_queries())),
            source,
            output,
        ],
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, parents in _commands().items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sojourn").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except SojournError as exc:
        log.error("%s", exc)
        return 1
    return 0
