"""Initialize a lake: create its layers and load the registries and existing raw data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.frames import union_with_label, union_all
from wattshed.operators.staging import exceeds_text_limit
from wattshed.schemas import ID_TYPE, SCHEMAS
from wattshed.session import run_concurrently
from wattshed.sources.tables import table_path
from wattshed.storage.lake import Lake


def set_up_bronze(lake: Lake, input_dfs: Mapping[str, DataFrame]) -> None:
    """Create the three layers and seed each bronze table with its initial rows.

    Existing tables are skipped, so rerunning the setup neither duplicates rows nor reverts
    later merges.
    """
    lake.create_layers()
    missing_tables = [name for name in input_dfs if not lake.table(name).exists]
    run_concurrently(
        lake.spark,
        *(partial(load_table, lake, name, input_dfs[name]) for name in missing_tables),
    )


def load_table(lake: Lake, name: str, rows: DataFrame) -> None:
    """Overwrite a bronze table with ``rows``, conformed to its declared schema.

    Rows that exceed a text length limit are written intact to the rejected-rows table, never truncated.
    """
    typed_df = rows.to(SCHEMAS[name])
    is_too_long = exceeds_text_limit(typed_df.columns)
    lake.refused(name).replace(typed_df.filter(is_too_long))
    lake.table(name).replace(typed_df.filter(~is_too_long))


def summarize_bronze_tables(lake: Lake, table_names: Sequence[str]) -> DataFrame:
    """Return each bronze table's stored and rejected row counts, and its ID range if it has IDs."""

    def summarize_table(name: str) -> DataFrame:
        first_field = SCHEMAS[name][0]
        id_expr = (
            first_field.name
            if first_field.dataType == ID_TYPE
            else "CAST(NULL AS BIGINT)"
        )
        stored_df = lake.read(name).selectExpr(f"{id_expr} AS id", "true AS is_stored")
        rejected_df = lake.refused(name).read().selectExpr("false AS is_stored")
        return union_all([stored_df, rejected_df]).agg(
            F.expr("count_if(is_stored) AS rows_stored"),
            F.expr("count_if(NOT is_stored) AS rows_refused"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )

    return union_with_label(
        "table_name", {name: summarize_table(name) for name in table_names}
    )


def clone_to_scratch_lake(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Clone input tables into a scratch lake, for jobs that must not modify the originals.

    The clones are shallow: they share the input files, and all writes go to the scratch lake.
    """
    lake = Lake.scratch(spark)
    for name in table_names:
        lake.table(name).adopt(table_path(data_dir, name), SCHEMAS[name])
    return lake
