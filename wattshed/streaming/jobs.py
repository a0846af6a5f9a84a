"""Streaming jobs. Each takes a stream, writes to a lake and returns the running query.

None of them sets a watermark, because corrections must be applied however late they arrive. The merge
jobs keep no state outside the tables; the two aggregations keep one small state row per run or filter.

By default a job stops after processing all available data, which suits an hourly schedule. Pass an
``interval`` such as ``"5 minutes"`` to keep it running. With ``max_age``, older corrections are deferred
to :func:`~wattshed.plans.merge.merge_deferred_rows`, so a micro-batch rewrites only recent partitions.
"""

import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.frames import union_all
from wattshed.functions.nearby import prefilter_by_keys
from wattshed.operators import revisions
from wattshed.operators.staging import (
    GRID_POINTS,
    GRID_STAGE,
    WEATHER_POINTS,
    StagingTable,
)
from wattshed.plans.delivery import AtomicLoad, append_if_absent
from wattshed.plans.ingest import quarantine
from wattshed.plans.merge import defer_late_rows, merge_staged, stored_grid_rows
from wattshed.plans.refresh import refresh_gold
from wattshed.quality import metrics
from wattshed.session import cached, run_concurrently
from wattshed.sources import chunks, points
from wattshed.sources.replies import (
    REPLY_FORMATS,
    INDEX_FORMAT,
    is_valid_reply,
    parse_replies,
)
from wattshed.storage.files import Folder
from wattshed.storage.lake import Lake


def start_grid_upsert(
    lake: Lake,
    staged: DataFrame,
    interval: str | None = None,
    max_age: timedelta | None = None,
) -> StreamingQuery:
    """Upsert staged grid rows into the raw tables as they arrive."""

    def merge_batch(batch_df: DataFrame, load: AtomicLoad) -> None:
        merge_staged(
            lake, GRID_STAGE, defer_late_rows(lake, GRID_STAGE, batch_df, max_age), load
        )

    return _start_foreach_batch(lake, "grid_upsert", staged, merge_batch, interval)


def start_gold_refresh(
    lake: Lake,
    staged: DataFrame,
    interval: str | None = None,
    max_age: timedelta | None = None,
) -> StreamingQuery:
    """Merge staged grid rows and recompute the affected gold hours after each micro-batch."""

    def merge_and_refresh(batch_df: DataFrame, load: AtomicLoad) -> None:
        merge_staged(
            lake, GRID_STAGE, defer_late_rows(lake, GRID_STAGE, batch_df, max_age), load
        )
        refresh_gold(lake)

    return _start_foreach_batch(
        lake, "gold_refresh", staged, merge_and_refresh, interval
    )


def start_critical_alerts(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge complete runs of grid rows, and log each hour that a run moves into or out of Critical.

    Alerts are committed before their micro-batch is merged, so they are always computed against the
    pre-merge state of the raw tables, even on a retry.
    """

    def alert_and_merge(batch_df: DataFrame, load: AtomicLoad) -> None:
        alerts_table = lake.table("critical_alerts")
        if not load.is_in(alerts_table):
            alerts_table.append(
                revisions.critical_alerts(partial(stored_grid_rows, lake), batch_df),
                load.marks,
            )
        merge_staged(lake, GRID_STAGE, batch_df, load)

    return _start_foreach_batch(
        lake, "critical_alerts", staged, alert_and_merge, interval
    )


def start_series_ingest(
    lake: Lake,
    series: DataFrame,
    read_indexes: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Merge the data points of each hourly run's latest chunks as their responses arrive.

    ``read_indexes`` is called for every micro-batch to pick up new index responses. A series response
    that arrives before a valid index is buffered in ``waiting_replies`` and retried on every
    micro-batch and at startup. Every point has a merge key, so merging a response is idempotent.
    """

    def ingest_replies(*incoming_dfs: DataFrame) -> None:
        pending_table = lake.table("waiting_replies")
        replies_df = union_all(
            [*incoming_dfs, pending_table.read()]
            if pending_table.exists
            else incoming_dfs
        )
        hourly_df = replies_df.filter(F.col("job_kind") == chunks.HOURLY)
        raw_indexes_df = read_indexes().join(
            hourly_df, chunks.INDEX_REQUEST, "left_semi"
        )
        with cached(parse_replies(raw_indexes_df, INDEX_FORMAT)) as indexes_df:
            matched_df = chunks.match_series_replies(
                chunks.select_required_chunks(indexes_df, lake.read("filter_ref")),
                hourly_df,
            )
            points_df = _stage_replies(
                lake, GRID_POINTS, "series_payloads", matched_df, points.grid_points
            )
            merge_staged(lake, GRID_POINTS, points_df)
            pending_table.replace(_find_unindexed_replies(hourly_df, indexes_df))

    if (
        lake.table("waiting_replies").exists
        and not lake.read("waiting_replies").isEmpty()
    ):
        ingest_replies()
    return _start_foreach_batch(
        lake,
        "series_ingest",
        series,
        lambda batch_df, _: ingest_replies(batch_df),
        interval,
    )


def start_weather_ingest(
    lake: Lake, forecasts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge each valid weather response as it arrives, so newer runs overwrite earlier forecasts.

    Rows with an unparseable timestamp have no merge key and would accumulate with each response, so
    they go to ``untimed_weather`` instead. A late or duplicate response never overwrites a newer value.
    """

    def ingest_batch(batch_df: DataFrame, load: AtomicLoad) -> None:
        flatten = partial(
            points.forecast_points, locations=lake.read("weather_locations")
        )
        points_df = _stage_replies(
            lake, WEATHER_POINTS, "weather_payloads", batch_df.distinct(), flatten
        )
        has_timestamp = F.col("timestamp_utc").isNotNull()
        run_concurrently(
            lake.spark,
            lambda: append_if_absent(
                lake.table("untimed_weather"),
                points_df.filter(~has_timestamp),
                points.POINT_ORDER,
            ),
            lambda: merge_staged(
                lake, WEATHER_POINTS, points_df.filter(has_timestamp), load
            ),
        )

    return _start_foreach_batch(
        lake, "weather_ingest", forecasts, ingest_batch, interval
    )


def start_run_quality(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain running counts of rows and data quality issues per run and category in ``run_quality``."""
    return _start_upsert_stream(
        lake,
        "run_quality",
        metrics.run_quality(staged),
        ["run_at", "category"],
        interval,
    )


def start_latest_readings(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each filter's latest reading and its lag in ``latest_readings``."""
    return _start_upsert_stream(
        lake,
        "latest_readings",
        metrics.latest_readings(staged),
        ["filter_id"],
        interval,
    )


def _find_unindexed_replies(replies_df: DataFrame, indexes_df: DataFrame) -> DataFrame:
    """Return the distinct responses that have no valid index.

    Prefiltering by the unmatched request keys reduces the number of response bodies shuffled.
    """
    valid_indexes_df = indexes_df.filter(is_valid_reply())
    unmatched_keys_df = replies_df.select(*chunks.INDEX_REQUEST).join(
        valid_indexes_df, chunks.INDEX_REQUEST, "left_anti"
    )
    return (
        prefilter_by_keys(replies_df, unmatched_keys_df)
        .join(valid_indexes_df, chunks.INDEX_REQUEST, "left_anti")
        .distinct()
    )


def _stage_replies(
    lake: Lake,
    stage: StagingTable,
    source: str,
    replies_df: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse a micro-batch once, quarantine invalid responses and return the staged rows.

    Streams use separate staging tables because the batch loaders need theirs to recover from a failure.
    """
    staging_table = lake.table(f"streamed_{stage.name}")
    with cached(parse_replies(replies_df, REPLY_FORMATS[source])) as parsed_df:
        run_concurrently(
            lake.spark,
            lambda: staging_table.replace(flatten(parsed_df), rebalance=False),
            lambda: quarantine(lake, {source: parsed_df}),
        )
    return staging_table.read()


def _start_upsert_stream(
    lake: Lake,
    table_name: str,
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregates into the table ``table_name``.

    A replayed micro-batch is written again. This is idempotent because it holds full values rather than
    deltas, and necessary because Spark commits a micro-batch's state only once it is fully consumed.
    """

    def upsert_batch(updates_df: DataFrame, _: AtomicLoad) -> None:
        table = lake.table(table_name)
        versions = [updates_df, table.read()] if table.exists else [updates_df]
        versioned_df = union_all(
            df.withColumn("age", F.lit(age)) for age, df in enumerate(versions)
        )
        table.replace(
            versioned_df.groupBy(*key_cols)
            .agg(F.min_by(F.struct(*updates_df.columns), "age").alias("row"))
            .select("row.*")
        )

    return _start_foreach_batch(
        lake, table_name, aggregated_df, upsert_batch, interval, output_mode="update"
    )


def _start_foreach_batch(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, AtomicLoad], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with an ``AtomicLoad`` that lets tables detect replays."""
    checkpoint_path = lake.checkpoint_path(job_name)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so they are only unique together with the query ID.
        query_id = json.loads(
            Folder(lake.spark, checkpoint_path).read_text("metadata")
        )["id"]
        process_batch(batch_df, AtomicLoad({f"stream {job_name} {query_id}": batch_id}))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
