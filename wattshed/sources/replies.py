"""Parse and validate raw replies against declared JSON schemas.

Parsing adds two columns: ``body``, the typed JSON, and ``reason``, the rejection reason (null if
valid). A reply is accepted or rejected as a whole, so a chunk is never partially loaded.

A parsed body is several times larger than its compressed text, so replies are deduplicated,
filtered and joined first, then parsed in the same stage that flattens them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import END_OF_TIME_MS
from wattshed.functions.frames import conform_to_schema, union_with_label
from wattshed.schemas import ENERGY_TYPE, WEATHER_MEASURES

HTTP_OK = 200

# Columns that identify a request. Each request type populates only those that apply.
REQUEST_COLUMNS = {
    "run_at": "timestamp_ntz",
    "job_kind": "string",
    "filter_id": "bigint",
    "region": "string",
    "chunk_ms": "bigint",
    "location_name": "string",
}

# Deduplication key for replies.
REPLY_KEY = ("source_table", "run_at", "fetch_id")
REPLY_COLUMNS = {"source_table": "string", "fetch_id": "bigint", **REQUEST_COLUMNS}

# Randomized so that it cannot collide with a JSON key in a payload.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""


@dataclass(frozen=True)
class ReplyFormat:
    """The schema and SQL expressions used to parse and validate one type of reply.

    Attributes:
        fields: DDL schema of the JSON object.
        body: expression that extracts the body from the parsed object, available as ``reply``.
        is_well_formed: predicate on ``body`` and ``payload`` for checks a schema cannot express.
    """

    fields: str
    body: str
    is_well_formed: str


def _bind_once(name: str, value_sql: str, result_sql: str) -> str:
    """Evaluate ``value_sql`` once as ``name`` in ``result_sql``. Catalyst would inline an alias at each use."""
    return f"transform(array({value_sql}), {name} -> {result_sql})[0]"


def _parse_json_object(fields: str) -> str:
    """Build SQL to parse ``payload`` as a struct, null unless it is exactly one object matching ``fields``.

    ``from_json`` ignores anything after the first value, so the payload is wrapped in an array with
    a sentinel as its second element. Trailing text then causes a syntax error, and a payload that
    adds a value or closes the array is detected because the sentinel is no longer at index 1.
    """
    wrapped_sql = f"""concat('{{"{_SENTINEL_FIELD}":[', payload, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    struct_fields = ", ".join(filter(None, [fields, f"{_SENTINEL_FIELD} boolean"]))
    parsed_sql = f"from_json({wrapped_sql}, '{_SENTINEL_FIELD} array<struct<{struct_fields}>>, unreadable string', {_STRICT_JSON_OPTIONS})"
    elements_sql = f"envelope.{_SENTINEL_FIELD}"
    is_valid_sql = (
        f"envelope.unreadable IS NULL AND get({elements_sql}, 1).{_SENTINEL_FIELD}"
    )
    return _bind_once(
        "envelope", parsed_sql, f"IF({is_valid_sql}, {elements_sql}[0], NULL)"
    )


INDEX_FORMAT = ReplyFormat(
    fields="timestamps array<bigint>",
    body="coalesce(reply.timestamps, array())",
    is_well_formed="forall(body, chunk -> chunk IS NOT NULL)",
)

# Cast a [timestamp, value] pair to a point, or null if malformed or out of range. Null values are allowed.
_POINT_SQL = f"""IF(
    size(pair) = 2 AND pair[0] >= 0 AND pair[0] < {END_OF_TIME_MS}
        AND (pair[1] IS NULL OR abs(pair[1]) < {10 ** (ENERGY_TYPE.precision - ENERGY_TYPE.scale)}),
    struct(bigint(pair[0]) AS epoch_ms, CAST(pair[1] AS {ENERGY_TYPE.simpleString()}) AS value_mwh),
    NULL)"""

# Pairs are parsed as decimals for precision, but Spark also accepts strings like "12" as decimals.
# Reparsing as doubles rejects those. Typical payloads have no quote after the first bracket and skip this.
_IS_NUMERIC_SERIES_SQL = f"""(
    instr(substring(payload, instr(payload, '[')), '"') = 0
    OR {_parse_json_object("series array<array<double>>")} IS NOT NULL)"""

SERIES_FORMAT = ReplyFormat(
    fields="series array<array<decimal(19,4)>>",
    body=f"transform(coalesce(reply.series, array()), pair -> {_POINT_SQL})",
    is_well_formed=f"forall(body, point -> point IS NOT NULL) AND {_IS_NUMERIC_SERIES_SQL}",
)

_MEASURE_ARRAY_FIELDS = ", ".join(
    f"{measure} array<double>" for measure in WEATHER_MEASURES
)

FORECAST_FORMAT = ReplyFormat(
    fields=f"hourly struct<time array<string>, {_MEASURE_ARRAY_FIELDS}>",
    body="reply.hourly",
    is_well_formed="body.time IS NOT NULL",
)

REPLY_FORMATS = {
    "index_payloads": INDEX_FORMAT,
    "series_payloads": SERIES_FORMAT,
    "weather_payloads": FORECAST_FORMAT,
}
GRID_PAYLOAD_TABLES = ("index_payloads", "series_payloads")


def parse_replies(replies_df: DataFrame, reply_format: ReplyFormat) -> DataFrame:
    """Add the parsed ``body`` and rejection ``reason``, and set ``payload`` to null for valid replies.

    This does not deduplicate. Call ``distinct`` first to remove replies that landed twice.
    """
    body_sql = _bind_once(
        "reply",
        _parse_json_object(reply_format.fields),
        f"IF(reply IS NULL, NULL, {reply_format.body})",
    )
    reason_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status != {HTTP_OK} THEN 'http_error'
        WHEN payload IS NULL OR payload = '' THEN 'empty_body'
        WHEN body IS NOT NULL AND {reply_format.is_well_formed} THEN NULL
        WHEN {_parse_json_object("")} IS NOT NULL THEN 'wrong_shape'
        ELSE 'not_json' END"""
    result_sql = _bind_once(
        "body", body_sql, f"struct(body AS body, {reason_sql} AS reason)"
    )
    # Use a generator instead of a projection so that filtering on the result doesn't reparse the payload.
    parsed_df = replies_df.selectExpr("*", f"inline(array({result_sql}))")
    return parsed_df.withColumn("payload", F.expr("IF(reason IS NULL, NULL, payload)"))


def is_valid_reply() -> Column:
    """Check whether a parsed reply passed validation."""
    return F.expr("reason IS NULL")


def union_invalid_replies(parsed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the invalid replies from each payload table, keeping the request columns needed to retry."""
    invalid_dfs = {
        name: df.filter(~is_valid_reply()).drop("body")
        for name, df in parsed_dfs.items()
    }
    columns = {
        **REPLY_COLUMNS,
        "http_status": "int",
        "reason": "string",
        "payload": "string",
    }
    return conform_to_schema(union_with_label("source_table", invalid_dfs), columns)
