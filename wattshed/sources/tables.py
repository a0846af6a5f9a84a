"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.schemas import SCHEMAS
from wattshed.sources.points import grid_points
from wattshed.sources.replies import REPLY_FORMATS, SERIES_FORMAT, parse_replies


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_payload_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given raw payload tables, defaulting to all three."""
    return {name: read_table(spark, data_dir, name) for name in names or REPLY_FORMATS}


def read_replies(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read, deduplicate, parse and validate the replies in the payload table ``name``."""
    return parse_replies(
        read_table(spark, data_dir, name).distinct(), REPLY_FORMATS[name]
    )


def read_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points from valid series replies for registered filters as typed grid rows."""
    replies_df = read_table(spark, data_dir, "series_payloads").distinct()
    registered_df = replies_df.join(
        read_table(spark, data_dir, "filter_ref"), "filter_id"
    )
    return grid_points(parse_replies(registered_df, SERIES_FORMAT))
