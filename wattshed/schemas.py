"""Explicit schemas for every table ingested into the lake. Schemas are never inferred on read."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
DOUBLE_TYPE = DoubleType()
ENERGY_TYPE = DecimalType(18, 4)
ENERGY_SUM_TYPE = DecimalType(28, 4)

HOUR_KEY = ["region", "timestamp_utc"]

WEATHER_MEASURES = (
    "temperature_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
)

# Maximum string length of each bronze column, in Unicode code points.
TEXT_LIMITS = {
    "filter_name": 100,
    "location_name": 50,
    "category": 50,
    "region": 20,
    "resolution": 20,
    "unit": 20,
}

# Audit columns added by merges: the load that last wrote the row, and the arrival positions of the
# records that supplied its attributes and its measures. They are null in a table's seed rows.
ARRIVAL_TYPE = "struct<run_at: timestamp_ntz, number: bigint, point: int>"
AUDIT_COLUMNS = {
    "load_no": "int",
    "first_arrival": ARRIVAL_TYPE,
    "last_arrival": ARRIVAL_TYPE,
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GRID_READING_FIELDS = {
    "filter_id": ID_TYPE,
    "filter_name": TEXT_TYPE,
    "region": TEXT_TYPE,
    "resolution": TEXT_TYPE,
    "timestamp_utc": TIMESTAMP_TYPE,
    "value_mwh": ENERGY_TYPE,
}
_WEATHER_READING_FIELDS = {
    "location_name": TEXT_TYPE,
    "latitude": DOUBLE_TYPE,
    "longitude": DOUBLE_TYPE,
    "timestamp_utc": TIMESTAMP_TYPE,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE_TYPE),
}
_GRID_REQUEST_FIELDS = {
    "fetch_id": ID_TYPE,
    "run_at": TIMESTAMP_TYPE,
    "job_kind": TEXT_TYPE,
    "filter_id": ID_TYPE,
    "region": TEXT_TYPE,
}
_RESPONSE_FIELDS = {"http_status": IntegerType(), "payload": TEXT_TYPE}

SCHEMAS = {
    "filter_ref": _build_schema(
        filter_id=ID_TYPE, filter_name=TEXT_TYPE, category=TEXT_TYPE, unit=TEXT_TYPE
    ),
    "weather_locations": _build_schema(
        location_name=TEXT_TYPE,
        region=TEXT_TYPE,
        latitude=DOUBLE_TYPE,
        longitude=DOUBLE_TYPE,
    ),
    "grid_generation_raw": _build_schema(
        record_id=ID_TYPE, **_GRID_READING_FIELDS, ingested_at=TIMESTAMP_TYPE
    ),
    "grid_load_raw": _build_schema(
        record_id=ID_TYPE, **_GRID_READING_FIELDS, ingested_at=TIMESTAMP_TYPE
    ),
    "weather_raw": _build_schema(
        record_id=ID_TYPE, **_WEATHER_READING_FIELDS, ingested_at=TIMESTAMP_TYPE
    ),
    "grid_stage": _build_schema(
        arrival_id=ID_TYPE,
        run_at=TIMESTAMP_TYPE,
        category=TEXT_TYPE,
        **_GRID_READING_FIELDS
    ),
    "weather_stage": _build_schema(
        arrival_id=ID_TYPE, run_at=TIMESTAMP_TYPE, **_WEATHER_READING_FIELDS
    ),
    "index_payloads": _build_schema(**_GRID_REQUEST_FIELDS, **_RESPONSE_FIELDS),
    "series_payloads": _build_schema(
        **_GRID_REQUEST_FIELDS, chunk_ms=ID_TYPE, **_RESPONSE_FIELDS
    ),
    "weather_payloads": _build_schema(
        fetch_id=ID_TYPE,
        run_at=TIMESTAMP_TYPE,
        location_name=TEXT_TYPE,
        attempt=IntegerType(),
        **_RESPONSE_FIELDS
    ),
    "semantic_requests": _build_schema(
        request_id=ID_TYPE,
        region=TEXT_TYPE,
        measure_name=TEXT_TYPE,
        agg_name=TEXT_TYPE,
        grid_status=TEXT_TYPE,
        range_start=TIMESTAMP_TYPE,
        range_end=TIMESTAMP_TYPE,
    ),
    "analyst_questions": _build_schema(
        question_id=ID_TYPE,
        region=TEXT_TYPE,
        question=TEXT_TYPE,
        asked_at=TIMESTAMP_TYPE,
    ),
}


@dataclass(frozen=True)
class RawTable:
    """A bronze table of readings and the rules for merging staged rows into it.

    Attributes:
        name: the table's name in the lake.
        target: the label that identifies the table in staged rows and reports.
        series: the column that, with the timestamp, forms the merge key.
        attributes: insert-only columns that keep their initial value.
        measures: columns that are overwritten on update.
    """

    name: str
    target: str
    series: str
    attributes: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def merge_key(self) -> list[str]:
        return [self.series, "timestamp_utc"]

    @property
    def columns(self) -> list[str]:
        return SCHEMAS[self.name].fieldNames()


_GRID_ATTRIBUTES = ("filter_name", "region", "resolution")

GENERATION = RawTable(
    "grid_generation_raw", "Generation", "filter_id", _GRID_ATTRIBUTES, ("value_mwh",)
)
LOAD = RawTable("grid_load_raw", "Load", "filter_id", _GRID_ATTRIBUTES, ("value_mwh",))
WEATHER = RawTable(
    "weather_raw",
    "Weather",
    "location_name",
    ("latitude", "longitude"),
    WEATHER_MEASURES,
)

GRID_TABLES = (GENERATION, LOAD)
RAW_TABLES = (GENERATION, LOAD, WEATHER)

GRID_TABLE_NAMES = tuple(table.name for table in GRID_TABLES)
RAW_TABLE_NAMES = tuple(table.name for table in RAW_TABLES)
REGISTRY_TABLE_NAMES = ("filter_ref", "weather_locations")
