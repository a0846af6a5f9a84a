"""The command line: one command per job that a scheduler or an operator starts."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import catalog
from wattshed.functions.clock import timestamp_literal
from wattshed.functions.frames import create_literal_df
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE
from wattshed.plans import bronze, ingest, merge, refresh, upkeep
from wattshed.quality import trend
from wattshed.schemas import RAW_TABLE_NAMES, REGISTRY_TABLE_NAMES
from wattshed.semantic.questions import answer_questions
from wattshed.semantic.requests import answer_requests
from wattshed.session import build_session
from wattshed.sources import landing, registry
from wattshed.sources.chunks import BACKFILL, BACKFILL_START, HOURLY
from wattshed.sources.replies import REPLY_FORMATS, GRID_PAYLOAD_TABLES, parse_replies
from wattshed.sources.tables import read_table
from wattshed.storage.lake import GOLD_TABLE, Lake
from wattshed.streaming import jobs
from wattshed.streaming.feed import Feed

MAX_DISPLAY_ROWS = 50

_STAGES = {stage.name: stage for stage in (GRID_STAGE, WEATHER_STAGE)}

# Each streaming job, with the input table whose rows its feed carries.
_STREAMS = {
    "grid_upsert": (jobs.start_grid_upsert, "grid_stage"),
    "gold_refresh": (jobs.start_gold_refresh, "grid_stage"),
    "critical_alerts": (jobs.start_critical_alerts, "grid_stage"),
    "run_quality": (jobs.start_run_quality, "grid_stage"),
    "latest_readings": (jobs.start_latest_readings, "grid_stage"),
    "series_ingest": (jobs.start_series_ingest, "series_payloads"),
    "weather_ingest": (jobs.start_weather_ingest, "weather_payloads"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Rows that it returns are printed, or written to the new folder ``--out``."""
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        for name in catalog.QUERIES:
            print(f"{name}: {catalog.get_query_description(name)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    try:
        rows = options.run(build_session(), options)
    except (AnalysisException, FileNotFoundError, merge.RepeatedKeyError) as error:
        sys.exit(f"wattshed: {error}")
    if rows is not None and options.out:
        rows.write.parquet(options.out)
    elif rows is not None:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _setup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a lake from existing tables, or an empty one for the German national grid."""
    lake = Lake(spark, options.lake)
    names = (*REGISTRY_TABLE_NAMES, *RAW_TABLE_NAMES)
    if options.data:
        inputs = {name: read_table(spark, options.data, name) for name in names}
    else:
        inputs = registry.create_national_tables(spark)
    bronze.set_up_bronze(lake, inputs)
    return bronze.summarize_bronze_tables(lake, names)


def _register(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the list of filters or of weather locations."""
    lake = Lake(spark, options.lake)
    bronze.load_table(
        lake, options.table, read_table(spark, options.data, options.table)
    )
    return bronze.summarize_bronze_tables(lake, [options.table])


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the new hourly runs into the raw tables."""
    ingest.ingest_hourly(
        Lake(spark, options.lake), _read_responses(spark, options, HOURLY)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load the new backfill runs into the raw grid tables."""
    replies = _read_responses(spark, options, BACKFILL)
    ingest.backfill_history(
        Lake(spark, options.lake), replies, options.cutoff, options.batches
    )


def _cycle(spark: SparkSession, options: Namespace) -> None:
    """Load all new runs, record the quality metrics, and refresh silver and gold."""
    replies = _read_responses(spark, options, HOURLY)
    upkeep.run_cycle(Lake(spark, options.lake), replies, options.at, options.cutoff)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a table of typed rows into the raw tables."""
    lake = Lake(spark, options.lake)
    stage = _STAGES[options.table]
    rows = merge.defer_late_rows(
        lake, stage, read_table(spark, options.data, stage.name), options.max_age
    )
    merge.merge_staged(lake, stage, rows, strict=options.strict)


def _release(spark: SparkSession, options: Namespace) -> None:
    """Merge the old corrections that were held back, month by month."""
    for stage in _STAGES.values():
        merge.merge_deferred_rows(Lake(spark, options.lake), stage)


def _preview(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the gold hours that merging grid_stage would add, remove or restate."""
    lake = Lake(spark, options.lake)
    merge.preview_merge(lake, read_table(spark, options.data, GRID_STAGE.name))
    return lake.read("merge_preview")


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Bring silver and gold up to date with the raw tables."""
    refresh.refresh_layers(Lake(spark, options.lake), options.full)


def _monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the row and null counts of the raw tables to the quality history."""
    return upkeep.record_quality(Lake(spark, options.lake), options.at)


def _deduplicate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete all but the newest raw row of each merge key."""
    return upkeep.deduplicate_raw(Lake(spark, options.lake))


def _trend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the quality history, newest first, with each metric's change."""
    history = trend.with_metric_changes(
        Lake(spark, options.lake).read("quality_history")
    )
    return history.orderBy(F.desc("measured_at"), "table_name", "metric")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite each log as one folder, so that it reads faster."""
    upkeep.compact_logs(Lake(spark, options.lake))


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that hold no current rows, for a retention job to remove."""
    for table in Lake(spark, options.lake).tables():
        for folder in table.unused_folders():
            print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a feed, until it has caught up or at an interval."""
    start, table_name = _STREAMS[options.job]
    if start is jobs.start_series_ingest:
        indexes = Feed(spark, f"{options.feeds}/index_payloads", "index_payloads")
        start = partial(start, read_indexes=indexes.read)
    if options.max_age is not None:
        if start not in (jobs.start_grid_upsert, jobs.start_gold_refresh):
            sys.exit("wattshed: only grid_upsert and gold_refresh can hold rows back")
        start = partial(start, max_age=options.max_age)
    stream = Feed(spark, f"{options.feeds}/{table_name}", table_name).stream()
    start(
        Lake(spark, options.lake), stream, interval=options.interval
    ).awaitTermination()


def _ask(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer questions in plain English about one region, from the gold table."""
    asked = create_literal_df(
        spark,
        ({"region": options.region, "question": text} for text in options.questions),
    )
    hours = (
        Lake(spark, options.lake)
        .read(GOLD_TABLE)
        .filter(F.col("region") == options.region)
    )
    answers = answer_questions(
        asked.withColumn("asked_at", timestamp_literal(options.at)), hours
    )
    return answers.orderBy("question", "period_start", "grid_status")


def _answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer the table semantic_requests from the gold table."""
    requests = read_table(spark, options.data, "semantic_requests")
    return answer_requests(requests, Lake(spark, options.lake).read(GOLD_TABLE))


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables or, if it is a report, on a lake."""
    return catalog.QUERIES[options.name](spark, options.folder)


def _read_responses(
    spark: SparkSession, options: Namespace, job_kind: str
) -> ingest.Responses:
    folder = options.replies
    names = tuple(REPLY_FORMATS) if job_kind == HOURLY else GRID_PAYLOAD_TABLES
    if options.layout == "mirror":
        return landing.read_mirror(spark, folder, options.at, job_kind, names)
    if options.layout == "lines":
        landed = {
            name: landing.read_landed_replies(spark, f"{folder}/{name}", name)
            for name in names
        }
        # A damaged line may belong to no run, so that no loader would ever look at it.
        lost = {
            name: parse_replies(rows.filter("http_status IS NULL"), REPLY_FORMATS[name])
            for name, rows in landed.items()
        }
        ingest.quarantine(Lake(spark, options.lake), lost)
        return landed
    return {name: read_table(spark, folder, name) for name in names}


def _build_parser() -> ArgumentParser:
    time = datetime.fromisoformat
    shared = {
        "lake": {"help": "root folder of the lake"},
        "data": {"help": "folder of input tables, each named <table>.parquet"},
        "replies": {"help": "folder of landed replies"},
        "--layout": {
            "choices": ("parquet", "lines", "mirror"),
            "default": "parquet",
            "help": "payload tables, a folder of JSON lines for each, or one run's plain download",
        },
        "--at": {
            "type": time,
            "default": datetime.now(timezone.utc),
            "help": "UTC; default: now",
        },
        "--cutoff": {
            "type": time,
            "default": BACKFILL_START,
            "help": "first time to backfill",
        },
        "--max-age": {
            "type": lambda days: timedelta(days=float(days)),
            "metavar": "DAYS",
            "help": "hold back rows that are older than this at their run, until `release`",
        },
        "--out": {
            "help": "write the rows to this new Parquet folder instead of printing them"
        },
    }
    parser = ArgumentParser(
        "wattshed", description="Hourly electricity and weather analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *arguments: str) -> Callable:
        job = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        for argument in arguments:
            job.add_argument(argument, **shared[argument])
        return job.add_argument

    option = command(_setup, "lake", "--out")
    option("--data", **shared["data"])
    option = command(_register, "lake", "data", "--out")
    option("table", choices=REGISTRY_TABLE_NAMES)

    command(_ingest, "lake", "replies", "--layout", "--at")
    option = command(_backfill, "lake", "replies", "--layout", "--at", "--cutoff")
    option(
        "--batches", type=int, default=1, help="how many commits to split the load into"
    )
    command(_cycle, "lake", "replies", "--layout", "--at", "--cutoff")

    option = command(_merge, "lake", "data", "--max-age")
    option("table", choices=_STAGES)
    option(
        "--strict",
        action="store_true",
        help="fail on a key that is repeated within a run",
    )
    command(_release, "lake")
    command(_preview, "lake", "data", "--out")
    option = command(_refresh, "lake")
    option(
        "--full", action="store_true", help="rebuild everything, not only what changed"
    )

    command(_monitor, "lake", "--at", "--out")
    command(_trend, "lake", "--out")
    command(_deduplicate, "lake", "--out")
    command(_compact, "lake")
    command(_unused, "lake")

    option = command(_stream, "lake", "--max-age")
    option("feeds", help="folder with a feed for each input table")
    option("job", choices=_STREAMS)
    option(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )

    option = command(_ask, "lake", "--at", "--out")
    option("region")
    option("questions", nargs="+")
    command(_answer, "lake", "data", "--out")

    option = command(_query, "--out")
    option("name", choices=catalog.QUERIES, metavar="name")
    option("folder")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser
