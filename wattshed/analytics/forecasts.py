"""Accuracy of weather forecasts, measured against the values that superseded them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import snap_to_zero
from wattshed.operators.silver import WEATHER_MEANS, with_region
from wattshed.schemas import WEATHER

_MEASURES = list(WEATHER_MEANS.values())


def compute_forecast_errors(
    stored_df: DataFrame, staged_df: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute mean error, MAE and RMSE per region, measure and lead time (rounded up to whole hours).

    ``stored_df`` and ``staged_df`` hold cleaned weather rows. A row issued before its timestamp is a
    forecast, and is compared with the latest row issued at or after that timestamp. Ties on issue
    time go to the latest arrival. Both sides are deduplicated before the join.
    """
    merge_key = WEATHER.merge_key

    def to_versions(
        df: DataFrame, issued_at_col: str, is_staged: bool, id_col: str
    ) -> DataFrame:
        version_expr = f"struct({is_staged} AS is_staged, {id_col} AS id, struct({', '.join(_MEASURES)}) AS measures)"
        return df.selectExpr(
            *merge_key, f"{issued_at_col} AS issued_at", f"{version_expr} AS version"
        )

    versions_df = to_versions(stored_df, "ingested_at", False, "record_id").union(
        to_versions(staged_df, "run_at", True, "arrival_id")
    )
    predicted_df = versions_df.filter("issued_at < timestamp_utc")
    observed_df = versions_df.filter("issued_at >= timestamp_utc")
    forecasts_df = predicted_df.groupBy(*merge_key, "issued_at").agg(
        F.expr("max(version).measures AS forecast")
    )
    actuals_df = observed_df.groupBy(*merge_key).agg(
        F.expr("max(struct(issued_at, version)).version.measures AS outcome")
    )
    errors_df = with_region(
        forecasts_df.join(actuals_df, merge_key), locations
    ).selectExpr(
        "region",
        "(timestamp_utc - issued_at - INTERVAL 1 MICROSECOND) div INTERVAL 1 HOUR + 1 AS lead_hours",
        *(f"forecast.{name} - outcome.{name} AS {name}" for name in _MEASURES),
    )

    error = F.col("error")
    return (
        errors_df.unpivot(["region", "lead_hours"], _MEASURES, "measure_name", "error")
        .filter(error.isNotNull())
        .groupBy("region", "measure_name", "lead_hours")
        .agg(
            F.count("*").alias("forecast_count"),
            snap_to_zero(F.avg(error)).alias("mean_error"),
            snap_to_zero(F.avg(F.abs(error))).alias("mean_abs_error"),
            snap_to_zero(F.sqrt(F.avg(error * error))).alias("rms_error"),
        )
    )
