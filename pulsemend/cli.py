"""The command line: ``python -m pulsemend <command> --help``.

A location is a folder, or the address of a service:

    kafka://HOST:PORT[,HOST:PORT]/TOPIC[,TOPIC]
    mongodb:DATABASE.COLLECTION     the connection string is read from MONGODB_URI
    cassandra:KEYSPACE.TABLE        from CASSANDRA_HOSTS or CASSANDRA_BUNDLE,
                                    and CASSANDRA_USERNAME and CASSANDRA_PASSWORD
    console:

Kafka logins are read from KAFKA_OPTIONS, a JSON object of connector options. Secrets come from the
environment so that they never show in a process list.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemend.jobs.history import convert_export, publish_history, replay_history
from pulsemend.jobs.ingest import enqueue_recovered_messages
from pulsemend.jobs.repair import backfill_days
from pulsemend.operators.messages import get_message_key_columns
from pulsemend.plans import (
    cleaning,
    history,
    ingest,
    models,
    monitoring,
    repair,
    steps,
    store,
)
from pulsemend.rules import BLANK_LABEL_RULES, STANDARD_RULES, CleaningRules
from pulsemend.session import build_session
from pulsemend.sources import services
from pulsemend.sources.csv_export import Export
from pulsemend.sources.tables import TABLE_SCHEMAS
from pulsemend.streaming import cleaner, landing
from pulsemend.streaming.dashboard import start_dashboard_streams

Query = Callable[[SparkSession, str], DataFrame]

_KAFKA_PREFIX = "kafka://"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pulsemend").setLevel(logging.INFO)
    args.command(args)


def get_named_queries() -> dict[str, Query]:
    """Every query of ``pulsemend.plans`` by its name."""
    return {
        name: function
        for area in (
            cleaning,
            history,
            ingest,
            repair,
            store,
            monitoring,
            models,
            steps,
        )
        for name, function in inspect.getmembers(area, inspect.isfunction)
        if function.__module__ == area.__name__ and not name.startswith("_")
    }


def clean(args: argparse.Namespace) -> None:
    """Stream messages, drop unusable readings, cap outliers, fill gaps and store the result."""
    spark = build_session()
    messages = _read_messages(spark, args, budgeted=not args.per_trigger)
    places = (
        messages,
        _target(args.store, (*get_message_key_columns(messages), "pos")),
        args.checkpoint,
    )
    if args.per_trigger:
        rules = replace(_rules_from_args(args), exact_quartiles=False)
        job = cleaner.clean_per_trigger(
            spark, *places, profiles=args.profiles, rules=rules, every=args.every
        )
    else:
        job = cleaner.clean_per_message(
            spark, *places, rules=_rules_from_args(args), every=args.every
        )
    job.awaitTermination()


def conform(args: argparse.Namespace) -> None:
    """Stream messages into typed, usable but unrepaired readings."""
    messages = _read_messages(build_session(), args)
    table = _target(args.store, (*get_message_key_columns(messages), "pos"))
    landing.append_conformed(
        messages, table, args.checkpoint, rules=_rules_from_args(args), every=args.every
    ).awaitTermination()


def dead_letters(args: argparse.Namespace) -> None:
    """Stream the messages that yield no usable reading into a table, with the reason."""
    messages = _read_messages(build_session(), args)
    table = _target(args.store, get_message_key_columns(messages))
    landing.append_dead_letters(
        messages, table, args.checkpoint, rules=_rules_from_args(args), every=args.every
    ).awaitTermination()


def archive(args: argparse.Namespace) -> None:
    """Stream raw messages into a folder per topic and day."""
    messages = _read_messages(build_session(), args)
    jobs = landing.archive_topics(
        messages, args.store, args.checkpoint, preview=args.preview, every=args.every
    )
    for job in jobs:
        job.awaitTermination()


def monitor(args: argparse.Namespace) -> None:
    """Stream messages through the cleaner into a store, and on into daily cohort figures."""
    spark = build_session()
    messages = _read_messages(spark, args)
    *_, figures = start_dashboard_streams(
        messages, args.folder, rules=_rules_from_args(args), every=args.every
    )
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        figures.awaitTermination()


def salvage(args: argparse.Namespace) -> None:
    """Queue the complete records of cut-off messages for cleaning."""
    messages = (
        build_session()
        .read.schema(TABLE_SCHEMAS["topic_messages"])
        .parquet(args.messages)
    )
    enqueue_recovered_messages(messages, args.queue)


def convert(args: argparse.Namespace) -> None:
    """Write CSV files as one Parquet table, matching columns by name and inferring their types."""
    convert_export(build_session(), args.export, args.table, args.quarantine)


def publish(args: argparse.Namespace) -> None:
    """Publish a CSV history export as hourly JSON messages."""
    spark, topic = build_session(), args.topic
    if topic.startswith(_KAFKA_PREFIX):
        topic = services.kafka_sink(
            *_parse_kafka_address(topic), _load_kafka_options(), args.partitions
        )
    publish_history(spark, _export_from_args(args), topic, args.quarantine)


def replay(args: argparse.Namespace) -> None:
    """Take a CSV history export through messages and the cleaner into a store."""
    spark = build_session()
    replay_history(
        spark,
        _export_from_args(args),
        _target(args.store),
        args.work,
        rules=_rules_from_args(args),
    )


def backfill(args: argparse.Namespace) -> None:
    """Rebuild days of the clean table from landed text records."""
    records = (
        build_session()
        .read.schema(TABLE_SCHEMAS["wire_readings"])
        .parquet(args.records)
    )
    backfill_days(
        records, args.table, args.first_day, args.last_day, _rules_from_args(args)
    )


def query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder, and print its first rows or write them all."""
    result = get_named_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pulsemend",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: argparse.ArgumentParser, **positional: str):
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(command=command)
        for argument, meaning in positional.items():
            added.add_argument(argument, help=meaning)
        return added

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "source", help="a folder of Parquet messages, or a kafka:// address"
    )
    source.add_argument(
        "--every", help='keep running, with a trigger such as "30 seconds"'
    )
    source.add_argument(
        "--limit", type=int, help="files, or Kafka messages, per micro-batch"
    )
    source.add_argument(
        "--starting-offsets", default="earliest", help="for a new Kafka stream"
    )
    stream = argparse.ArgumentParser(add_help=False, parents=[source])
    stream.add_argument("store", help="the location to append to")
    stream.add_argument("checkpoint", help="the folder that a restart resumes from")

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--blank-labels", action="store_true", help="only blank labels are gaps"
    )
    rules.add_argument(
        "--seed", type=int, default=0, help="fixes the draw that fills bmi"
    )

    cleaning_options = add(clean, stream, rules)
    cleaning_options.add_argument(
        "--per-trigger",
        action="store_true",
        help="pool statistics over each micro-batch",
    )
    cleaning_options.add_argument(
        "--profiles", help="a folder for the --per-trigger statistics"
    )
    add(conform, stream, rules)
    add(dead_letters, stream, rules)
    add(archive, stream).add_argument(
        "--preview", action="store_true", help="print each batch"
    )
    add(
        monitor,
        source,
        rules,
        folder="for the store, the dashboard table and the checkpoints",
    )
    add(salvage, messages="a table of messages", queue="the folder to add them to")
    add(convert, export="CSV files", table="a new folder", quarantine="a new folder")

    export = argparse.ArgumentParser(add_help=False)
    export.add_argument("export", help="a CSV file, or a folder of them")
    export.add_argument(
        "--infer", action="store_true", help="read each file by its own header"
    )
    topic = add(
        publish,
        export,
        topic="a folder or a kafka:// address",
        quarantine="a new folder",
    )
    topic.add_argument(
        "--partitions", type=int, help="of the topic, to fill each in time order"
    )
    add(replay, export, rules, store="the location to append to", work="a new folder")

    days = add(
        backfill, rules, records="a table of landed records", table="the clean table"
    )
    days.add_argument("--first-day", type=date.fromisoformat)
    days.add_argument("--last-day", type=date.fromisoformat)

    named = add(query)
    named.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see: queries"
    )
    named.add_argument("data", help="the folder that holds the input tables")
    named.add_argument("--output", help="a new folder for the result")
    add(queries)
    return parser


def _rules_from_args(args: argparse.Namespace) -> CleaningRules:
    return replace(
        BLANK_LABEL_RULES if args.blank_labels else STANDARD_RULES, seed=args.seed
    )


def _export_from_args(args: argparse.Namespace) -> Export:
    return Export(args.export, layout=None) if args.infer else Export(args.export)


def _read_messages(
    spark: SparkSession, args: argparse.Namespace, budgeted: bool = True
) -> DataFrame:
    source = args.source
    if source.startswith(_KAFKA_PREFIX):
        servers, topics = _parse_kafka_address(source)
        options = {"startingOffsets": args.starting_offsets, **_load_kafka_options()}
        source = services.KafkaSource(servers, topics.split(","), options=options)
    return services.read_message_stream(spark, source, args.limit, budgeted=budgeted)


def _target(
    location: str, document_key: Sequence[str] = ()
) -> services.ConnectorSink | str:
    service, colon, name = location.partition(":")
    outer, _, inner = name.partition(".")
    match service + colon:
        case "kafka:":
            raise SystemExit(
                "a Kafka address takes messages from publish, and is no store"
            )
        case "mongodb:" | "cassandra:" if not (outer and inner) or "/" in outer:
            raise SystemExit(
                f"write {service}:DATABASE.NAME; the address goes in the environment"
            )
        case "mongodb:":
            if "MONGODB_URI" not in os.environ:
                raise SystemExit("set MONGODB_URI to the connection string")
            return services.mongodb_sink(
                os.environ["MONGODB_URI"], outer, inner, document_key
            )
        case "cassandra:":
            return services.cassandra_sink(
                outer,
                inner,
                hosts=os.environ.get("CASSANDRA_HOSTS"),
                cloud_bundle=os.environ.get("CASSANDRA_BUNDLE"),
                username=os.environ.get("CASSANDRA_USERNAME"),
                password=os.environ.get("CASSANDRA_PASSWORD"),
            )
        case "console:":
            return services.ConsoleSink()
    return location


def _parse_kafka_address(location: str) -> tuple[str, str]:
    servers, _, topics = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not (servers and topics):
        raise SystemExit("a Kafka address has the form kafka://HOST:PORT/TOPIC")
    return servers, topics


def _load_kafka_options() -> dict[str, str]:
    return json.loads(os.environ.get("KAFKA_OPTIONS", "{}"))
