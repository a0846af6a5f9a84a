"""Staging table definitions: target routing, arrival ordering and validation rules."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.frames import union_with_label
from wattshed.schemas import GRID_TABLES, SCHEMAS, TEXT_LIMITS, WEATHER, RawTable
from wattshed.sources.points import POINT_ORDER

ARRIVAL_ORDER = ("run_at", "arrival_id")

# Merge key of a grid reading across both raw grid tables.
READING_KEY = ["category", "filter_id", "timestamp_utc"]


def union_by_category(dfs_by_table: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Union both raw grid tables, adding a leading ``category`` column to match the staged rows."""
    return union_with_label(
        "category", {table.target: dfs_by_table[table] for table in GRID_TABLES}
    )


def exceeds_text_limit(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any column exceeds its bronze length limit. Never null."""
    checks = [
        f"length({name}) > {TEXT_LIMITS[name]}"
        for name in columns
        if name in TEXT_LIMITS
    ]
    return F.expr(f"({' OR '.join(checks)}) IS TRUE")


@dataclass(frozen=True)
class StagingTable:
    """A staging table and its validation rules.

    Attributes:
        name: name of the staging table.
        tables: target raw tables, which all have the same columns.
        order: columns that sort rows by arrival and uniquely identify each row.
    """

    name: str
    tables: tuple[RawTable, ...]
    order: tuple[str, ...]

    @property
    def shape(self) -> RawTable:
        """A representative target table, used to look up the shared columns."""
        return self.tables[0]

    def check_schema(self, df: DataFrame) -> None:
        """Raise ``TypeError`` if a required column is missing from ``df`` or has the wrong type."""
        actual_types = {field.name: field.dataType for field in df.schema}
        required_columns = {
            *self.shape.merge_key,
            *self.shape.attributes,
            *self.shape.measures,
        }
        mismatched_fields = [
            field.simpleString()
            for field in SCHEMAS[self.shape.name]
            if field.name in required_columns
            and actual_types.get(field.name) != field.dataType
        ]
        if mismatched_fields:
            raise TypeError(
                f"rows for {self.name} need the columns {', '.join(mismatched_fields)}"
            )

    def target(self) -> Column:
        """Return each row's target: its category, or a constant if there is only one target table."""
        return F.col("category") if len(self.tables) > 1 else F.lit(self.shape.target)

    def blocking_problems(self) -> dict[str, Column]:
        """Return the conditions that reject a row, keyed by rejection reason."""
        is_known_target = self.target().isin([table.target for table in self.tables])
        return {
            "too_long": exceeds_text_limit(self.shape.columns),
            "unknown_category": ~is_known_target.eqNullSafe(True),
        }

    def refusal(self) -> Column:
        """Return each row's first rejection reason, or null if the row is accepted."""
        checks = self.blocking_problems()
        return F.coalesce(
            *(F.when(condition, name) for name, condition in checks.items())
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(self.refusal().isNull())

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rejected rows with all their columns and the rejection ``reason``."""
        return df.withColumn("reason", self.refusal()).filter("reason IS NOT NULL")


GRID_STAGE = StagingTable("grid_stage", GRID_TABLES, ARRIVAL_ORDER)
WEATHER_STAGE = StagingTable("weather_stage", (WEATHER,), ARRIVAL_ORDER)
GRID_POINTS = StagingTable("grid_points", GRID_TABLES, POINT_ORDER)
WEATHER_POINTS = StagingTable("weather_points", (WEATHER,), POINT_ORDER)

_UNKNOWN_KEY_ISSUES = {
    "filter_id": "unknown_filter",
    "location_name": "unknown_location",
}


def find_validation_issues(
    df: DataFrame, stage: StagingTable, registry_df: DataFrame
) -> DataFrame:
    """Return one row per staged row and validation issue, flagging issues that block the merge.

    ``registry_df`` lists the known filters or locations.
    """
    series_column = stage.shape.series
    blocking_checks = stage.blocking_problems()
    checks: Mapping[str, Column] = {
        **blocking_checks,
        "null_timestamp": F.col("timestamp_utc").isNull(),
        _UNKNOWN_KEY_ISSUES[series_column]: F.col("is_listed").isNull(),
    }
    issues = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        df.join(
            registry_df.select(series_column, F.lit(True).alias("is_listed")),
            series_column,
            "left",
        )
        .select("arrival_id", F.explode(issues).alias("problem"), "run_at")
        .filter("problem IS NOT NULL")
        .withColumn("blocks_merge", F.col("problem").isin(*blocking_checks))
    )


def find_key_conflicts(df: DataFrame, stage: StagingTable) -> DataFrame:
    """Return the merge keys that are duplicated within a run, counting both valid and invalid rows."""
    sequence_column = stage.order[1]
    return (
        df.filter("timestamp_utc IS NOT NULL")
        .groupBy(
            "run_at",
            stage.target().alias("target"),
            F.col(stage.shape.series).cast("string").alias("series_key"),
            "timestamp_utc",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*stage.shape.measures)).alias(
                "distinct_readings"
            ),
            F.max(sequence_column).alias(f"last_{sequence_column}"),
        )
        .filter("row_count > 1")
    )
