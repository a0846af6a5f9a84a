"""Loaders that ingest landed replies into the raw tables.

The hourly loader ingests each filter's latest chunk and each location's weather. The backfill ingests
every listed chunk from a cutoff onwards. Both skip and report unusable data.

``taken_replies`` tracks every reply that a loader has processed. Any other reply is new, however late
it lands, and its request is reprocessed with all of that request's replies. Merges are
order-independent, so the raw tables end up as if everything had been loaded together.

A load has three steps: stage its rows and mark its replies as processed, merge the rows, and record it
in ``load_log``. An interrupted loader completes the pending load before starting the next.
"""

import logging
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import as_utc, timestamp_literal
from wattshed.functions.frames import (
    conform_to_schema,
    create_literal_df,
    union_with_label,
)
from wattshed.functions.months import month_key
from wattshed.operators.staging import GRID_POINTS, WEATHER_POINTS, StagingTable
from wattshed.plans.delivery import AtomicLoad, append_if_absent
from wattshed.plans.merge import MergeCounts, merge_staged
from wattshed.session import cached, run_concurrently
from wattshed.sources import chunks, points, skipped
from wattshed.sources.chunks import BACKFILL, BACKFILL_START, HOURLY, INDEX_REQUEST
from wattshed.sources.landing import read_landed_replies
from wattshed.sources.replies import (
    REPLY_FORMATS,
    GRID_PAYLOAD_TABLES,
    REPLY_COLUMNS,
    REPLY_KEY,
    SERIES_FORMAT,
    parse_replies,
    union_invalid_replies,
)
from wattshed.storage.lake import Lake

log = logging.getLogger(__name__)

# Landed replies keyed by payload table name. ``weather_payloads`` is optional.
Responses = Mapping[str, DataFrame]

_LOAD = "load"


@dataclass(frozen=True)
class StagedBatch:
    """A batch of staged rows that is committed atomically to each raw table."""

    delivery: AtomicLoad
    rows: Mapping[StagingTable, DataFrame]


def ingest_hourly(lake: Lake, replies: Responses) -> list[MergeCounts]:
    """Load new replies from hourly runs into the generation, load and weather tables."""
    return _run_load(lake, replies, [HOURLY])


def ingest_all(
    lake: Lake, replies: Responses, cutoff: datetime = BACKFILL_START
) -> list[MergeCounts]:
    """Load new replies from hourly and backfill runs. The latest run wins, regardless of job kind."""
    return _run_load(lake, replies, [HOURLY, BACKFILL], cutoff)


def backfill_history(
    lake: Lake, replies: Responses, cutoff: datetime = BACKFILL_START, batches: int = 1
) -> list[MergeCounts]:
    """Load new backfill replies from ``cutoff`` onwards. A different cutoff reprocesses all of them.

    Each of the ``batches`` is committed separately, which limits the work lost on failure.
    """
    if batches < 1:
        raise ValueError("a backfill needs at least one batch")
    return _run_load(
        lake,
        {name: replies[name] for name in GRID_PAYLOAD_TABLES},
        [BACKFILL],
        cutoff,
        batches,
    )


def stage_load(
    lake: Lake,
    replies: Responses,
    job_kinds: Iterable[str],
    cutoff: datetime = BACKFILL_START,
    batches: int = 1,
) -> list[StagedBatch]:
    """Return the batches of the pending load, staging new replies as a load if none is pending.

    Only the chunks required by an index are parsed. Invalid replies go to ``quarantine``, and requests
    that yielded no data to ``skipped_requests``.
    """
    if pending_batches := _get_pending_batches(lake):
        return pending_batches
    landed_dfs = {
        name: (
            df if "job_kind" in df.columns else df.withColumn("job_kind", F.lit(HOURLY))
        )
        for name, df in replies.items()
    }
    processed_table = lake.table("taken_replies")
    matches_job_kind = F.col("job_kind").isin(*job_kinds)
    new_df = conform_to_schema(
        union_with_label("source_table", landed_dfs), REPLY_COLUMNS
    ).filter(matches_job_kind)
    new_df = new_df.withColumn(
        "scope",
        F.when(F.col("job_kind") == BACKFILL, f"from {as_utc(cutoff)}").otherwise(
            "latest"
        ),
    )
    if processed_table.exists:
        new_df = new_df.join(processed_table.read(), [*REPLY_KEY, "scope"], "left_anti")
    (first_run, last_run), pending_write = run_concurrently(
        lake.spark,
        new_df.agg(F.min("run_at"), F.max("run_at")).first,
        partial(processed_table.write, new_df),
    )
    if last_run is None:
        log.info("no new replies to load")
        return []

    in_scope = matches_job_kind & (F.col("run_at") >= timestamp_literal(first_run))
    stages = _write_staging_tables(
        lake,
        {name: df.filter(in_scope) for name, df in landed_dfs.items()},
        pending_write.rows,
        cutoff,
    )
    metadata = {
        _LOAD: processed_table.notes.get(_LOAD, 0) + 1,
        "batches": batches,
        "last_run_at": last_run.isoformat(),
    }
    processed_table.append(
        pending_write, {**metadata, "stages": [stage.name for stage in stages]}
    )
    return _get_pending_batches(lake)


def merge_batch(lake: Lake, batch: StagedBatch) -> list[MergeCounts]:
    """Merge a batch into the raw tables, skipping those that have already committed it."""
    merge_tasks = [
        partial(merge_staged, lake, stage, df, batch.delivery)
        for stage, df in batch.rows.items()
    ]
    return list(chain.from_iterable(run_concurrently(lake.spark, *merge_tasks)))


def quarantine(lake: Lake, parsed_dfs: Responses) -> None:
    """Append invalid replies to ``quarantine``, storing each only once even if it is redelivered."""
    append_if_absent(
        lake.table("quarantine"), union_invalid_replies(parsed_dfs), REPLY_KEY
    )


def load_landing_folder(lake: Lake, landing_dir: str) -> None:
    """Load all series replies in a landing folder into typed tables, regardless of their filter.

    Points are written to ``landed_points``, each reply's validation result to ``landed_replies``, and
    the bodies of invalid replies to ``quarantine``.
    """
    name = "series_payloads"
    with cached(
        parse_replies(
            read_landed_replies(lake.spark, landing_dir, name).distinct(), SERIES_FORMAT
        )
    ) as series_df:
        points_df = points.explode_series_points(series_df)
        run_concurrently(
            lake.spark,
            lambda: lake.table("landed_points").replace(points_df, rebalance=False),
            lambda: lake.table("landed_replies").replace(
                series_df.drop("body", "payload")
            ),
            lambda: quarantine(lake, {name: series_df}),
        )


def _run_load(
    lake: Lake,
    replies: Responses,
    job_kinds: Iterable[str],
    cutoff: datetime = BACKFILL_START,
    batches: int = 1,
) -> list[MergeCounts]:
    resumed_counts = _complete_load(lake, _get_pending_batches(lake))
    return resumed_counts + _complete_load(
        lake, stage_load(lake, replies, job_kinds, cutoff, batches)
    )


def _get_pending_batches(lake: Lake) -> list[StagedBatch]:
    """Split the pending load into batches by month, so that no two share a key or rewrite the same month."""
    metadata = lake.table("taken_replies").notes
    if metadata.get(_LOAD) == lake.table("load_log").notes.get(_LOAD):
        return []
    staged_dfs = {
        stage: lake.read(stage.name)
        for stage in (GRID_POINTS, WEATHER_POINTS)
        if stage.name in metadata["stages"]
    }
    assigned_batch = F.pmod(
        F.floor(month_key() / 100) * 12 + month_key() % 100 - 1,
        F.lit(metadata["batches"]),
    )
    return [
        StagedBatch(
            AtomicLoad({f"loader batch {batch_index + 1}": metadata[_LOAD]}),
            {
                stage: df.filter(assigned_batch == batch_index)
                for stage, df in staged_dfs.items()
            },
        )
        for batch_index in range(metadata["batches"])
    ]


def _complete_load(lake: Lake, batches: list[StagedBatch]) -> list[MergeCounts]:
    counts = [count for batch in batches for count in merge_batch(lake, batch)]
    if batches:
        metadata = lake.table("taken_replies").notes
        entry = {
            _LOAD: metadata[_LOAD],
            "last_run_at": timestamp_literal(
                datetime.fromisoformat(metadata["last_run_at"])
            ),
        }
        report_df = create_literal_df(
            lake.spark, (entry | asdict(count) for count in counts)
        )
        lake.table("load_log").append(report_df, {_LOAD: metadata[_LOAD]})
    return counts


def _write_staging_tables(
    lake: Lake, landed_dfs: Responses, new_df: DataFrame, cutoff: datetime
) -> list[StagingTable]:
    """Stage the rows for every request that has a new reply in ``new_df``."""
    with ExitStack() as stack:
        parsed_dfs = {}

        def parse_and_cache(name: str, df: DataFrame) -> DataFrame:
            parsed_dfs[name] = stack.enter_context(
                cached(parse_replies(df, REPLY_FORMATS[name]))
            )
            return parsed_dfs[name]

        indexes_df = parse_and_cache(
            "index_payloads",
            landed_dfs["index_payloads"]
            .join(new_df, INDEX_REQUEST, "left_semi")
            .distinct(),
        )
        chunks_df = stack.enter_context(
            cached(
                chunks.select_required_chunks(
                    indexes_df, lake.read("filter_ref"), cutoff
                )
            )
        )
        series_df = parse_and_cache(
            "series_payloads",
            chunks.match_series_replies(chunks_df, landed_dfs["series_payloads"]),
        )
        in_scope = (F.col("job_kind") != BACKFILL) | (
            F.col("timestamp_utc") >= timestamp_literal(cutoff)
        )
        staged_dfs = {GRID_POINTS: points.grid_points(series_df).filter(in_scope)}
        skipped_dfs = [
            skipped.filters(indexes_df, chunks_df),
            skipped.find_skipped_chunks(chunks_df, series_df),
        ]

        if "weather_payloads" in landed_dfs:
            locations_df = lake.read("weather_locations")
            request_key = ["run_at", "location_name"]
            forecasts_df = parse_and_cache(
                "weather_payloads",
                landed_dfs["weather_payloads"]
                .join(new_df, request_key, "left_semi")
                .distinct(),
            )
            # Exclude previously merged forecasts, whose null-timestamp rows would be inserted again.
            new_forecasts_df = points.get_latest_valid_forecasts(forecasts_df).join(
                new_df, [*request_key, "fetch_id"], "left_semi"
            )
            staged_dfs[WEATHER_POINTS] = points.forecast_points(
                new_forecasts_df, locations_df
            )
            skipped_dfs.append(
                skipped.find_skipped_locations(forecasts_df, locations_df)
            )

        run_concurrently(
            lake.spark,
            *(
                partial(lake.table(stage.name).replace, df, rebalance=False)
                for stage, df in staged_dfs.items()
            ),
            lambda: quarantine(lake, parsed_dfs),
            lambda: append_if_absent(
                lake.table("skipped_requests"), skipped.report(*skipped_dfs)
            ),
        )
    return list(staged_dfs)
