"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattshed.schemas import RAW_TABLE_NAMES, REGISTRY_TABLE_NAMES, SCHEMAS
from wattshed.sources.tables import table_path
from wattshed.storage.files import Folder
from wattshed.storage.lake import Lake

MONDAY = datetime(2024, 1, 1)
TOTAL_LOAD = "Stromverbrauch Gesamt"

_DEFAULTS = {
    "filter_id": 1,
    "filter_name": "Erdgas",
    "category": "Generation",
    "unit": "MWh",
    "region": "North",
    "resolution": "hour",
    "location_name": "Harbour",
    "latitude": 54.0,
    "longitude": 10.0,
    "timestamp_utc": MONDAY,
    "temperature_2m": 5.0,
    "wind_speed_10m": 4.0,
    "ingested_at": datetime(2024, 6, 1),
    "run_at": datetime(2024, 7, 1),
    "asked_at": datetime(2026, 3, 11, 9),
    "job_kind": "hourly",
    "chunk_ms": 1_704_067_200_000,
    "attempt": 1,
    "http_status": 200,
}


def hour(offset_hours: float) -> datetime:
    """Return the timestamp ``offset_hours`` hours after the start of Monday, 1 January 2024."""
    return MONDAY + timedelta(hours=offset_hours)


def epoch_ms(timestamp: datetime) -> int:
    """Convert a UTC timestamp to epoch milliseconds, the format used by the sources."""
    return int(timestamp.replace(tzinfo=timezone.utc).timestamp() * 1000)


def run(offset_hours: int) -> datetime:
    """Return a loader run's start time, later than the default ``ingested_at``."""
    return _DEFAULTS["run_at"] + timedelta(hours=offset_hours)


def reading(
    at: float | None, value: Any, name: str | None = "Erdgas", **columns: Any
) -> dict:
    """Build a grid row timestamped ``at`` hours after ``MONDAY``."""
    timestamp = None if at is None else hour(at)
    return {
        "timestamp_utc": timestamp,
        "value_mwh": value,
        "filter_name": name,
        **columns,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow input table from partial rows, filling in sequential ids and default values."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = []
    for row_number, row in enumerate(rows, 1):
        ids = dict.fromkeys(
            ("record_id", "arrival_id", "fetch_id", "request_id", "question_id"),
            row_number,
        )
        values = {**_DEFAULTS, **ids, **row}
        if values.get("value_mwh") is not None:
            values["value_mwh"] = Decimal(str(values["value_mwh"]))
        records.append(values)
    return pa.Table.from_pylist(records, schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build an input table as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_inputs(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def init_lake_from_dir(lake: Lake, data_dir: str) -> Lake:
    """Initialize the lake from the registry and raw tables in a data directory."""
    for name in (*REGISTRY_TABLE_NAMES, *RAW_TABLE_NAMES):
        lake.table(name).adopt(table_path(data_dir, name), SCHEMAS[name])
    return lake


def seed_lake(lake: Lake, **tables: Iterable[Mapping[str, Any]]) -> Lake:
    """Seed the lake with the given registry and raw tables. Unspecified tables are empty."""
    return init_lake_from_dir(lake, write_inputs(Path(f"{lake.root}-inputs"), **tables))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def fail_commits(table_name: str) -> Iterator[None]:
    """Inject a storage failure on commits to the given table and assert that the block raises it."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, draft: str, name: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise ConnectionError("the storage went away")
        original_publish(folder, draft, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a 1e-9 tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    frames = [
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=1e-9)
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    assert frames[0][non_float_columns].equals(frames[1][non_float_columns])
