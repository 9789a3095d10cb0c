"""Command-line interface. Run ``python -m haulsight <command>``, or pass ``__main__.py`` to spark-submit."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from haulsight.learning import (
    burn_model,
    fuel_forecast,
    segments,
    theft_classifier,
    type_inference,
)
from haulsight.plans import (
    fuel_loads,
    fuel_theft,
    log_upkeep,
    messages,
    retirement,
    speeding,
    speeding_loads,
)
from haulsight.plans.warehouse import Warehouse
from haulsight.queries.catalog import QUERIES
from haulsight.session import get_session
from haulsight.sources import topics
from haulsight.sources.backlog import Backlog, Replay
from haulsight.sources.inputs import read_input
from haulsight.sources.messages import file_stream
from haulsight.sources.tables import ViewableTable, superseded_folders
from haulsight.sources.views import create_database
from haulsight.streaming import (
    deduplicate,
    enrichment,
    fuel,
    motion,
    status,
    summaries,
    telemetry,
)
from haulsight.streaming.compaction import CompactedLog
from haulsight.streaming.job import TRIGGER_SECONDS

# Job name -> (job class, input tables required in addition to the message stream).
STREAM_JOBS = {
    "telemetry": (telemetry.TelemetryStream, ["equipment"]),
    "log": (enrichment.LogStream, ["equipment"]),
    "snapshot-log": (enrichment.SnapshotLogStream, ["equipment", "equipment_updates"]),
    "fuel-theft": (fuel.FuelTheftStream, []),
    "ordered-fuel-theft": (fuel.OrderedFuelTheftStream, []),
    "fuel-changes": (fuel.FuelChangeStream, []),
    "topic-theft": (fuel.TopicTheftStream, []),
    "speeding": (motion.SpeedingStream, []),
    "getaways": (motion.SpeedingAfterTheftStream, []),
    "zone-crossings": (motion.ZoneCrossingStream, ["work_zones"]),
    "deduplicate": (deduplicate.DeduplicationStream, []),
    "status": (status.LatestStatusStream, []),
    "silences": (status.SilenceStream, []),
    "windows": (summaries.FixedWindowStream, []),
    "low-fuel": (summaries.LowFuelStream, []),
    "sessions": (summaries.WorkSessionStream, []),
    "flow": (summaries.FlowMetricsStream, []),
}
DAILY_JOBS = {
    "speeding": speeding_loads.HighWatermarkLoad,
    "speeding-upsert": speeding_loads.LateRowUpsert,
    "fuel-diffs": fuel_loads.FuelDiffLoad,
    "fuel-theft": fuel_loads.TheftCarryOver,
}
BACKFILLS = {"speeding": speeding.backfill, "fuel-theft": fuel_theft.backfill}
# Model name -> (function that builds features from the log, function that applies the saved model to them).
PREDICTORS = {
    "theft": (theft_classifier.alert_features, theft_classifier.score),
    "type": (type_inference.machine_features, type_inference.predict),
    "forecast": (fuel_forecast.gauge_history, fuel_forecast.predict),
    "segments": (segments.machine_usage, segments.assign),
}


def _require_option(args: argparse.Namespace, option: str):
    """Return the value of a job-specific option, or exit with an error if it is missing."""
    value = getattr(args, option)
    if value is None:
        raise SystemExit(f"this job needs --{option.replace('_', '-')}")
    return value


def _make_table_loader(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> Callable[[], DataFrame]:
    path = _require_option(args, table)
    return lambda: read_input(spark, table, path)


def _read_message_source(
    spark: SparkSession, args: argparse.Namespace, with_envelope: bool = False
) -> DataFrame | Replay:
    subscription = topics.Subscription(
        args.source, args.starting, args.max_records, dict(args.option)
    )
    if args.kafka:
        return topics.from_kafka(
            topics.read_kafka_stream(spark, args.kafka, subscription), with_envelope
        )
    if args.topic_folder:
        return topics.TopicBacklog(
            spark, args.topic_folder, subscription, with_envelope
        )
    if with_envelope:
        raise SystemExit("this job needs --kafka or --topic-folder")
    if args.backlog:
        return Backlog(spark, args.source)
    return file_stream(spark, args.source, args.format, args.max_files)


def _register_output_tables(
    spark: SparkSession, job: object, args: argparse.Namespace
) -> None:
    """Register a job's output tables in ``--database`` under the names the job uses for them."""
    if not args.database:
        return
    create_database(spark, args.database, args.out)
    public_tables = {
        name: table
        for name, table in vars(job).items()
        if isinstance(table, ViewableTable) and name[0] != "_"
    }
    tables = (
        {"speeding": job}
        if isinstance(job, speeding_loads.LateRowUpsert)
        else public_tables
    )
    if not tables:
        raise SystemExit(
            "this job's summaries are combined as they are read, so they can't be named"
        )
    for name, table in tables.items():
        table.name_as(f"{args.database}.{name}")


def _log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.stream_log:
        return enrichment.to_batch_log(CompactedLog(spark, args.stream_log).read())
    return read_input(spark, "iot_log", args.log)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _describe_query(args: argparse.Namespace) -> None:
    print(inspect.getdoc(QUERIES[args.name]))


def _run_query(args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](get_session(args.name), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    spark = get_session(f"stream {args.job}")
    job_class, tables = STREAM_JOBS[args.job]
    job = job_class(
        spark, args.out, *(_make_table_loader(spark, args, table) for table in tables)
    )
    if args.warm_start:
        if not hasattr(job, "warm_start"):
            raise SystemExit("--warm-start is for the telemetry and fuel-theft streams")
        job.warm_start(read_input(spark, "iot_log", args.warm_start))
    _register_output_tables(spark, job, args)
    source = _read_message_source(
        spark, args, with_envelope=job_class is fuel.TopicTheftStream
    )
    if args.once or isinstance(source, Replay):
        job.drain(source)
    else:
        job.start(source, args.trigger_seconds).awaitTermination()


def _run_end_to_end(args: argparse.Namespace) -> None:
    spark = get_session("end to end")
    alerts_df = telemetry.run_end_to_end(
        spark,
        _read_message_source(spark, args),
        _make_table_loader(spark, args, "equipment"),
        args.out,
    )
    alerts_df.groupBy("kind").count().show()


def _run_daily(args: argparse.Namespace) -> None:
    spark = get_session(f"daily {args.job}")
    job = DAILY_JOBS[args.job](spark, args.out)
    _register_output_tables(spark, job, args)
    if args.catch_up:
        job.catch_up(_log(spark, args))
    else:
        job.run(_log(spark, args), args.day)


def _run_backfill(args: argparse.Namespace) -> None:
    threshold_kwargs = {} if args.threshold is None else {"threshold": args.threshold}
    spark = get_session(f"backfill {args.table}")
    BACKFILLS[args.table](
        _log(spark, args), args.out, name=args.name, **threshold_kwargs
    )


def _run_warehouse(args: argparse.Namespace) -> None:
    spark = get_session("warehouse")
    Warehouse(spark, args.out, args.database).refresh(_log(spark, args))


def _list_superseded(args: argparse.Namespace) -> None:
    spark = get_session("superseded")
    if args.table:
        paths = superseded_folders(spark, args.table)
    else:
        paths = CompactedLog(spark, args.stream_log).superseded_folders()
    for path in paths:
        print(path)


def _run_publish(args: argparse.Namespace) -> None:
    spark = get_session("publish")
    log_df = _log(spark, args)
    if args.dry_run or not (args.topic or args.kafka):
        messages.publish(log_df, args.out, args.load, args.dry_run)
        return
    records_df = topics.to_kafka(
        messages.log_to_messages(log_df), _require_option(args, "topic")
    )
    if args.kafka:
        topics.send_to_kafka(records_df, args.out, dict(args.option))
    else:
        topics.TopicFolder(spark, args.out, args.topic).publish(records_df)


def _run_compact(args: argparse.Namespace) -> None:
    stream_log = CompactedLog(get_session("compact"), args.stream_log)
    stream_log.compact()
    print(f"compacted through micro-batch {stream_log.compacted_through()}")


def _run_maintenance(args: argparse.Namespace) -> None:
    spark = get_session(f"upkeep {args.job}")
    log_df = _log(spark, args)
    match args.job:
        case "deduplicate":
            log_upkeep.write_deduplicated_log(log_df, args.out)
        case "reenrich":
            log_upkeep.reenrich(
                log_df, _make_table_loader(spark, args, "equipment")(), args.out
            )
        case "retain":
            log_upkeep.Retention(spark, args.out).run(
                log_df, _require_option(args, "keep_from")
            )
        case "merge":
            backlog_df, equipment_df = (
                _make_table_loader(spark, args, table)()
                for table in ("gps_messages", "equipment")
            )
            merged_log = log_upkeep.MergedLog(spark, args.out)
            merged_log.start_from(log_df)
            merged_log.merge(backlog_df, equipment_df)
        case "retire":
            archive = retirement.RetirementArchive(spark, args.out)
            archive.start_from(
                log_df,
                *(
                    _make_table_loader(spark, args, table)()
                    for table in ("gps_messages", "theft_reviews")
                ),
            )
            archive.run(_make_table_loader(spark, args, "equipment_updates")())


def _run_train(args: argparse.Namespace) -> None:
    spark = get_session(f"train {args.model}")
    log_df = _log(spark, args)
    match args.model:
        case "theft":
            theft_classifier.train(
                log_df, _make_table_loader(spark, args, "theft_reviews")(), args.out
            )
        case "type":
            type_inference.train(log_df, args.out)
        case "forecast":
            fuel_forecast.train(log_df, args.out, _require_option(args, "test_from"))
        case "segments":
            segments.train(log_df, args.out)
        case "burn":
            burn_model.train(log_df, args.out)


def _run_predict(args: argparse.Namespace) -> None:
    build_features, apply_model = PREDICTORS[args.model]
    features_df = build_features(_log(get_session(f"predict {args.model}"), args))
    apply_model(features_df, args.trained).drop("features").write.parquet(args.out)


def _add_table_arguments(parser: argparse.ArgumentParser, *tables: str) -> None:
    for table in tables:
        parser.add_argument(
            f"--{table}",
            metavar="PATH",
            help="Parquet table, for the jobs that need it",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_broker_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further broker setting",
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and state"
    )

    log_input_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    log_group = log_input_parser.add_mutually_exclusive_group(required=True)
    log_group.add_argument("--log", help="Parquet table with the columns of iot_log")
    log_group.add_argument("--stream-log", help="the iot_log folder of a streaming job")

    message_input_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser]
    )
    message_input_parser.add_argument(
        "--source",
        required=True,
        help="folder or file of messages, or the name of a topic",
    )
    source_group = message_input_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka brokers"
    )
    source_group.add_argument(
        "--topic-folder",
        metavar="PATH",
        help="work off a topic that was published here, then stop",
    )
    source_group.add_argument(
        "--backlog",
        action="store_true",
        help="replay a finished Parquet table in order, then stop",
    )
    message_input_parser.add_argument(
        "--max-files", type=int, help="most files in one micro-batch"
    )
    message_input_parser.add_argument(
        "--max-records",
        type=int,
        default=topics.RECORDS_PER_BATCH,
        help="most records of a topic in one micro-batch",
    )
    message_input_parser.add_argument(
        "--starting",
        default="earliest",
        help="where to begin a topic: latest, or offsets",
    )
    _add_broker_options(message_input_parser)
    _add_table_arguments(
        message_input_parser, "equipment", "equipment-updates", "work-zones"
    )

    parser = argparse.ArgumentParser(
        prog="haulsight", description="Telemetry analytics for equipment fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, description: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries, "list the queries")

    describe_parser = add_command(
        "describe", _describe_query, "say what a query returns and why"
    )
    describe_parser.add_argument("name", choices=QUERIES, metavar="name")

    query_parser = add_command(
        "query", _run_query, "run one query over a folder of input tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    query_parser.add_argument(
        "--out", help="new folder for the result; without it the first rows are printed"
    )

    stream_parser = add_command(
        "stream", _run_stream, "start or resume a streaming job", message_input_parser
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--database", help="name the job's tables in this database of the catalog"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="process what is there and stop"
    )
    stream_parser.add_argument("--trigger-seconds", type=int, default=TRIGGER_SECONDS)
    stream_parser.add_argument(
        "--warm-start",
        metavar="LOG",
        help="on the first start, take the last levels from this log",
    )

    compact_parser = add_command(
        "compact",
        _run_compact,
        "rewrite a stream's log by day; the stream may keep running",
    )
    compact_parser.add_argument(
        "--stream-log", required=True, help="the iot_log folder of a streaming job"
    )

    add_command(
        "end-to-end",
        _run_end_to_end,
        "drain the main stream, then rebuild its speeding table",
        message_input_parser,
    )

    daily_parser = add_command(
        "daily", _run_daily, "make one day's run of a daily job", log_input_parser
    )
    daily_parser.add_argument("job", choices=DAILY_JOBS)
    daily_parser.add_argument(
        "--database", help="name the job's tables in this database of the catalog"
    )
    yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    day_group = daily_parser.add_mutually_exclusive_group()
    day_group.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        default=yesterday,
        help="UTC day; yesterday by default",
    )
    day_group.add_argument(
        "--catch-up",
        action="store_true",
        help="run every day on which the log was loaded",
    )

    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        "rebuild an alert table from the whole log",
        log_input_parser,
    )
    backfill_parser.add_argument("table", choices=BACKFILLS)
    backfill_parser.add_argument(
        "--threshold",
        type=float,
        help="40 m/s for speeding and -10 for fuel theft by default",
    )
    backfill_parser.add_argument(
        "--name", help="name the table in the catalog, as table or database.table"
    )

    warehouse_parser = add_command(
        "warehouse",
        _run_warehouse,
        "refresh the named log, theft and speeding tables",
        log_input_parser,
    )
    warehouse_parser.add_argument("--database", required=True)

    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the folders that may be removed to free space",
    )
    target_group = superseded_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--table", help="the folder of a table: list its old versions"
    )
    target_group.add_argument(
        "--stream-log",
        help="the iot_log folder of a streaming job: list its compacted micro-batches",
    )

    publish_parser = add_command(
        "publish",
        _run_publish,
        "publish stored readings as tracker messages",
        log_input_parser,
    )
    publish_parser.add_argument(
        "--load", help="name of this delivery of files; repeating a name is an error"
    )
    publish_parser.add_argument(
        "--topic", help="publish keyed records to this topic, kept in the folder --out"
    )
    publish_parser.add_argument(
        "--kafka",
        action="store_true",
        help="--out names the Kafka brokers that keep the topic",
    )
    _add_broker_options(publish_parser)
    publish_parser.add_argument(
        "--dry-run", action="store_true", help="print all messages and publish nothing"
    )

    maintenance_parser = add_command(
        "upkeep",
        _run_maintenance,
        "write a cleaned, corrected, shortened or completed log",
        log_input_parser,
    )
    maintenance_parser.add_argument(
        "job", choices=("deduplicate", "reenrich", "retain", "merge", "retire")
    )
    maintenance_parser.add_argument(
        "--keep-from",
        type=dt.date.fromisoformat,
        help="first UTC day that retain keeps whole",
    )
    _add_table_arguments(
        maintenance_parser,
        "equipment",
        "equipment-updates",
        "gps-messages",
        "theft-reviews",
    )

    train_parser = add_command(
        "train",
        _run_train,
        "train and test a model, and store it in a new folder",
        log_input_parser,
    )
    train_parser.add_argument("model", choices=(*PREDICTORS, "burn"))
    train_parser.add_argument(
        "--test-from",
        type=dt.date.fromisoformat,
        help="first UTC day that the forecast is tested on",
    )
    _add_table_arguments(train_parser, "theft-reviews")

    predict_parser = add_command(
        "predict", _run_predict, "apply a stored model to a log", log_input_parser
    )
    predict_parser.add_argument("model", choices=PREDICTORS)
    predict_parser.add_argument(
        "--trained", required=True, help="the folder that train wrote"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("haulsight").setLevel(logging.INFO)
    args.run(args)
