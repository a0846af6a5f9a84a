"""List the weekly chunks available for each filter and select the ones to load.

``indexes_df`` holds index replies parsed by :func:`~wattshed.sources.replies.parse_replies`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import utc_date, from_epoch_ms, to_epoch_ms
from wattshed.sources.replies import is_valid_reply

HOURLY = "hourly"
BACKFILL = "backfill"
BACKFILL_START = datetime(2024, 1, 1)

INDEX_REQUEST = ["run_at", "job_kind", "filter_id", "region"]
CHUNK_REQUEST = [*INDEX_REQUEST, "chunk_ms"]


def explode_index_chunks(indexes_df: DataFrame) -> DataFrame:
    """Explode valid index replies into one row per chunk, with its position in the list."""
    exploded_df = indexes_df.filter(is_valid_reply()).select(
        "fetch_id",
        "filter_id",
        "region",
        F.posexplode("body").alias("list_index", "chunk_ms"),
    )
    return exploded_df.select(
        "fetch_id",
        "list_index",
        "filter_id",
        "region",
        "chunk_ms",
        from_epoch_ms("chunk_ms").alias("chunk_start"),
    )


def select_required_chunks(
    indexes_df: DataFrame, filters_df: DataFrame, cutoff: datetime = BACKFILL_START
) -> DataFrame:
    """Return the chunks each run must load for registered filters, with filter name and category.

    Uses the latest valid reply per index request, identified by ``index_fetch_id``. Hourly runs
    select the last chunk listed, not the largest, and select nothing if the list is empty or ends
    in 0. Backfills select every distinct chunk that starts at or after the cutoff.
    """
    chunks_sql = f"""CASE job_kind
        WHEN '{HOURLY}' THEN filter(array(try_element_at(body, -1)), chunk -> chunk != 0)
        WHEN '{BACKFILL}' THEN array_distinct(filter(body, chunk -> chunk >= {to_epoch_ms(cutoff)}))
        END"""
    latest_df = (
        indexes_df.filter(is_valid_reply())
        .groupBy(*INDEX_REQUEST)
        .agg(F.expr(f"max(struct(fetch_id, {chunks_sql} AS chunks)) AS newest"))
    )
    return latest_df.join(filters_df, "filter_id").selectExpr(
        *INDEX_REQUEST,
        "explode(newest.chunks) AS chunk_ms",
        "newest.fetch_id AS index_fetch_id",
        "filter_name",
        "category",
    )


def match_series_replies(chunks_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return the deduplicated, unparsed series replies that match a required chunk.

    Forces a sort-merge join: replies are few and compress so well that Spark would otherwise broadcast
    their payloads. The join also co-locates duplicates, so deduplication needs no second shuffle.

    The join key uses the run date; the exact time is a range predicate, which Spark doesn't partition by.
    One task thus gets a day's replies for a chunk and can pre-aggregate their points before the merge shuffle.
    """
    join_keys = ["run_day", *(name for name in CHUNK_REQUEST if name != "run_at")]
    replies_df, required_df = (
        df.withColumn("run_day", utc_date("run_at")) for df in (series_df, chunks_df)
    )
    aliases = {name: f"wanted_{name}" for name in (*join_keys, "run_at")}
    is_same_run = F.col("run_at").between(
        F.col("wanted_run_at"), F.col("wanted_run_at")
    )
    join_conditions = [
        *(F.col(name) == F.col(aliases[name]) for name in join_keys),
        is_same_run,
    ]
    matched_df = replies_df.join(
        required_df.withColumnsRenamed(aliases).hint("merge"), join_conditions
    )
    return matched_df.drop(*aliases.values()).distinct().drop("run_day")


def classify_chunk_status(chunks_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Classify each required chunk as ready, bad or missing based on its parsed series replies."""
    reply_stats_df = series_df.groupBy(*CHUNK_REQUEST).agg(
        F.count("*").alias("reply_count"), F.bool_or(is_valid_reply()).alias("is_ready")
    )
    is_ready = F.col("is_ready")
    return chunks_df.join(reply_stats_df, CHUNK_REQUEST, "left").select(
        *CHUNK_REQUEST,
        F.coalesce("reply_count", F.lit(0)).alias("reply_count"),
        F.when(is_ready, "ready")
        .when(~is_ready, "bad")
        .otherwise("missing")
        .alias("outcome"),
    )
