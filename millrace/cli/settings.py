"""CLI option groups and the functions that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from millrace.schemas import MEMBER_SCHEMA, PRIMARY_KEY, to_struct_type
from millrace.sinks.catalog import Catalog, TableName
from millrace.sinks.database import Database
from millrace.sinks.warehouse import (
    DORIS_QUERY_PORT,
    LABEL_PREFIX,
    DorisTable,
    LoadFolder,
)
from millrace.sources.generator import DEFAULT_RANGES, BehaviorGenerator
from millrace.sources.topics import ArchivedTopic, KafkaTopic, ParquetTopic, Topic
from millrace.streaming.run import Pace, Run
from millrace.workspace import new_scratch_path


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime. Assume UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def add_run(parser: ArgumentParser, needs_checkpoint: bool = True) -> None:
    group = parser.add_argument_group("run")
    group.add_argument(
        "--checkpoint", required=needs_checkpoint, help="shared folder for progress"
    )
    group.add_argument(
        "--pace", choices=[mode.value for mode in Pace], default="continuous"
    )
    group.add_argument("--interval", type=seconds, help="seconds between micro-batches")


def build_run(spark: SparkSession, args: Namespace) -> Run:
    checkpoint_dir = args.checkpoint or new_scratch_path(spark, args.job)
    watermark_delay = getattr(args, "disorder", timedelta(0))
    return Run(
        spark, args.job, checkpoint_dir, Pace(args.pace), args.interval, watermark_delay
    )


def add_topic(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    group.add_argument("--topic", required=True)
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bootstrap-servers", help="Kafka brokers, as host:port,..."
    )
    source_group.add_argument(
        "--topic-path", help="Parquet file or folder that holds the messages"
    )
    source_group.add_argument("--archive", help="folder written by archive-topic")
    group.add_argument(
        "--source-option", type=key_value, action="append", metavar="KEY=VALUE"
    )
    group.add_argument(
        "--keeps-order",
        action="store_true",
        help="limited batches follow arrival order, so jobs that need order may use them too",
    )


def build_topic(spark: SparkSession, args: Namespace) -> Topic:
    common_kwargs = {
        "options": dict(args.source_option or []),
        "keeps_order": args.keeps_order,
    }
    if args.topic_path:
        return ParquetTopic(spark, args.topic, args.topic_path, **common_kwargs)
    if args.archive:
        return ArchivedTopic(spark, args.topic, args.archive, **common_kwargs)
    return KafkaTopic(spark, args.topic, args.bootstrap_servers, **common_kwargs)


def add_members(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--members-topic",
        required=True,
        help="its name, or beside --topic-path its path",
    )


def build_members_topic(spark: SparkSession, args: Namespace) -> Topic:
    path_override = {"path": args.members_topic} if args.topic_path else {}
    return replace(build_topic(spark, args), name=args.members_topic, **path_override)


def add_clock(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("clock")
    group.add_argument(
        "--clock",
        choices=["wall", "arrival"],
        help="what times a message (default: wall in a continuous run, otherwise arrival)",
    )
    group.add_argument(
        "--disorder",
        type=seconds,
        default="5",
        help="seconds that arrival times may run backwards",
    )


def uses_wall_clock(args: Namespace) -> bool:
    mode = Pace(args.pace)
    if args.clock == "wall" and mode is not Pace.CONTINUOUS:
        raise ValueError("the wall clock needs a continuous run")
    return mode is Pace.CONTINUOUS and args.clock != "arrival"


def add_row(parser: ArgumentParser, columns: str = MEMBER_SCHEMA) -> None:
    group = parser.add_argument_group("rows")
    group.add_argument(
        "--columns", default=columns, help="Spark DDL (default: %(default)s)"
    )
    group.add_argument(
        "--key", nargs="+", default=PRIMARY_KEY, help="primary key (default: id)"
    )


def add_tables(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("source tables")
    group.add_argument(
        "--table", type=key_value, action="append", required=True, help="NAME=DDL"
    )
    group.add_argument(
        "--key", nargs="+", default=PRIMARY_KEY, help="primary key (default: id)"
    )
    add_output(parser)


def add_export(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export", required=True, help="Parquet file or folder of the true rows"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="new shared folder for this repair"
    )
    parser.set_defaults(pace=Pace.CATCH_UP.value, interval=None)


def add_replication(parser: ArgumentParser) -> None:
    parser.add_argument("--group", help="consumer group (default: the name of the job)")


def add_lake(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("lake table")
    group.add_argument(
        "--lake-path", required=True, help="folder that holds the databases"
    )
    group.add_argument("--lake-database", required=True)
    group.add_argument("--lake-table", required=True)
    group.add_argument(
        "--catalog", default="lake", help="name to give an Iceberg catalog"
    )
    group.add_argument(
        "--glue-region", help="use Iceberg with the Glue catalog of this region"
    )
    group.add_argument(
        "--iceberg-option",
        type=key_value,
        action="append",
        metavar="KEY=VALUE",
        help="use Iceberg with these catalog options, such as s3.endpoint=URL",
    )


def build_lake_table_name(spark: SparkSession, args: Namespace) -> TableName:
    path = args.lake_path
    name = args.catalog
    options = dict(args.iceberg_option or [])
    if args.glue_region:
        catalog = Catalog.glue(spark, path, name, args.glue_region, options)
    elif options:
        catalog = Catalog.iceberg(spark, path, name, options)
    else:
        catalog = Catalog(spark, path)
    return catalog.table(args.lake_database, args.lake_table)


def add_database(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("relational table")
    group.add_argument(
        "--jdbc-url", required=True, help="jdbc:mysql://host:port/database"
    )
    group.add_argument("--jdbc-table", required=True)
    group.add_argument("--jdbc-user")
    group.add_argument("--jdbc-password", help="best kept in an @FILE")


def build_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, args.jdbc_url, args.jdbc_user, args.jdbc_password)


def add_warehouse(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("warehouse table")
    target_group = group.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--doris", nargs=2, metavar=("HOST:PORT", "DATABASE.TABLE")
    )
    target_group.add_argument("--load-folder", help="folder made by create-load-folder")
    group.add_argument("--doris-query-port", type=int, default=DORIS_QUERY_PORT)
    group.add_argument("--doris-user", default="root")
    group.add_argument("--doris-password", default="", help="best kept in an @FILE")
    group.add_argument("--label-prefix", default=LABEL_PREFIX)


def build_warehouse(spark: SparkSession, args: Namespace) -> DorisTable | LoadFolder:
    table_args = to_struct_type(args.columns), args.key, args.label_prefix
    if args.load_folder:
        return LoadFolder(spark, args.load_folder, *table_args)
    credentials = (args.doris_user, args.doris_password)
    labels_path = f"{args.checkpoint}/sent_labels"
    port = args.doris_query_port
    return DorisTable(
        spark,
        *args.doris,
        *credentials,
        *table_args,
        sent_labels=labels_path,
        query_port=port,
    )


def add_generator(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("generated events")
    defaults = BehaviorGenerator()
    group.add_argument("--rows-per-second", type=int, default=defaults.rows_per_second)
    group.add_argument("--behavior-length", type=int, default=defaults.behavior_length)
    group.add_argument("--seed", type=int, default=defaults.seed)
    for name, bounds in DEFAULT_RANGES.items():
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag, type=int, nargs=2, default=bounds, metavar=("MIN", "MAX")
        )


def build_generator(args: Namespace) -> BehaviorGenerator:
    ranges = {name: tuple(getattr(args, name)) for name in DEFAULT_RANGES}
    return BehaviorGenerator(
        args.rows_per_second, ranges, args.behavior_length, args.seed
    )


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def add_range(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=utc_time, required=True, help="first minute to recompute"
    )
    parser.add_argument(
        "--end", type=utc_time, required=True, help="first minute to leave alone"
    )


def add_plan(parser: ArgumentParser) -> None:
    parser.add_argument(
        "plan", help="area and name of a plan, such as changes.cdc_chain_breaks"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the standard tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: print all rows)"
    )
    parser.add_argument(
        "--preview", type=int, metavar="ROWS", help="show only so many, as a table"
    )
