"""Read and write the landing zone, where raw replies are stored as text before ingestion."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.functions.clock import timestamp_literal
from wattshed.schemas import SCHEMAS
from wattshed.sources.points import RESOLUTION
from wattshed.sources.replies import HTTP_OK

_CORRUPT_RECORD_COLUMN = "broken_line"
_JSON_LINES_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Subdirectory and file glob for each payload table in a downloaded mirror.
_MIRROR_FILES = {
    "index_payloads": ("grid", f"index_{RESOLUTION}.json"),
    "series_payloads": ("grid", f"*_{RESOLUTION}_*.json"),
    "weather_payloads": ("weather", "*.json"),
}


def land_replies(replies_df: DataFrame, landing_dir: str) -> None:
    """Append replies to a landing directory as JSON Lines, with request fields and the raw payload.

    Each file holds many replies and is splittable by line, so the directory can be read in
    parallel without needing one file per reply.
    """
    replies_df.write.mode("append").options(**_JSON_LINES_OPTIONS).json(landing_dir)


def read_landed_replies(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Read replies from a landing directory using the schema of the payload table ``table_name``.

    A corrupt record doesn't fail the read. It becomes an invalid reply with a null status, the
    raw line as its payload and a hash of that line as its ``fetch_id``.
    """
    schema = StructType(list(SCHEMAS[table_name])).add(_CORRUPT_RECORD_COLUMN, "string")
    raw_df = spark.read.schema(schema).options(**_JSON_LINES_OPTIONS).json(landing_dir)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    return raw_df.withColumns(
        {
            "fetch_id": F.when(corrupt_record.isNull(), F.col("fetch_id")).otherwise(
                F.xxhash64(corrupt_record)
            ),
            "http_status": F.when(corrupt_record.isNull(), F.col("http_status")),
            "payload": F.coalesce(corrupt_record, "payload"),
        }
    ).drop(_CORRUPT_RECORD_COLUMN)


def read_mirror(
    spark: SparkSession,
    mirror_dir: str,
    run_at: datetime,
    job_kind: str,
    table_names: Iterable[str],
) -> dict[str, DataFrame]:
    """Read the given payload tables for one run from a downloaded mirror with one payload per file::

    grid/<filter>/<region>/index_hour.json
    grid/<filter>/<region>/<filter>_<region>_hour_<chunk>.json
    weather/<location>.json
    """

    def extract_from_path(pattern: str) -> Column:
        return F.regexp_extract("path", pattern, 1)

    columns = {
        "fetch_id": F.xxhash64("path", timestamp_literal(run_at)),
        "run_at": timestamp_literal(run_at),
        "job_kind": F.lit(job_kind),
        "filter_id": extract_from_path(r"/(\d+)/[^/]+/[^/]+$").try_cast("long"),
        "region": extract_from_path(r"/([^/]+)/[^/]+$"),
        "chunk_ms": extract_from_path(r"_(\d+)\.json$").try_cast("long"),
        "location_name": extract_from_path(r"/([^/]+)\.json$"),
        "attempt": F.lit(1),
        "http_status": F.lit(HTTP_OK),
        "payload": F.col("content").cast("string"),
    }

    def read_payloads(table_name: str) -> DataFrame:
        subdir, pattern = _MIRROR_FILES[table_name]
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        files_df = reader.format("binaryFile").load(f"{mirror_dir}/{subdir}")
        return files_df.withColumns(columns).select(*SCHEMAS[table_name].names)

    return {name: read_payloads(name) for name in table_names}
