"""Predict the probability that an hour is Critical from its weather and the preceding hours.

A per-region regression predicts the generation-load balance from weather and calendar features.
Recent residuals are carried forward to capture effects such as plant outages. A single logistic
regression then maps the distance from the Critical threshold to a probability. It is pooled across
regions, so those with few Critical hours benefit from the others' data.

Inputs are gold rows that have load data and an hour-aligned timestamp.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.clock import HOURS_PER_DAY, timestamp_literal
from wattshed.functions.energy import CRITICAL, STATUS_BOUNDS, is_critical
from wattshed.functions.frames import create_literal_df
from wattshed.models.renewable_output import WEATHER_FEATURES
from wattshed.models.ridge import RegionalRidge
from wattshed.operators.sequences import lookback_frame, with_lookback_columns, previous
from wattshed.schemas import HOUR_KEY
from wattshed.session import cached

MIN_TRAINING_HOURS = 100

_LOOKBACK_HOURS = HOURS_PER_DAY
_DAY_ANGLE = "2 * pi() * hour(timestamp_utc) / 24"

_BALANCE_REGRESSION = RegionalRidge(
    {
        **WEATHER_FEATURES,
        "no_weather": "int(avg_wind_speed IS NULL)",
        "weekend": "int(weekday(timestamp_utc) >= 5)",
        "day_sine": f"sin({_DAY_ANGLE})",
        "day_cosine": f"cos({_DAY_ANGLE})",
    },
    "generation_load_delta_mwh",
    penalty=0.05,
)

_FEATURE_COLUMNS = (
    "by_weather",
    "by_last_hour",
    "by_last_day",
    "was_critical",
    "lately_critical",
    "prior",
)


def train(hourly_df: DataFrame, model_path: str) -> None:
    """Fit and save a balance model for each region with enough hours, and the pooled logistic regression."""
    with cached(hourly_df):
        base_rates_df = hourly_df.groupBy("region").agg(
            F.avg(is_critical().cast("double")).alias("base_rate")
        )
        region_models_df = _BALANCE_REGRESSION.fit(hourly_df).filter(
            F.col("training_rows") >= MIN_TRAINING_HOURS
        )
        region_models_df.join(base_rates_df, "region").write.parquet(
            f"{model_path}/regions"
        )
        training_df = _with_features(hourly_df, model_path).select(
            array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"),
            is_critical().cast("double").alias("label"),
        )
        coefficients = _fit_logistic_regression(training_df)
    create_literal_df(hourly_df.sparkSession, [coefficients]).write.parquet(
        f"{model_path}/odds"
    )


def predict_critical_hours(
    hourly_df: DataFrame, start: datetime, model_path: str
) -> DataFrame:
    """Return the actual label, regional base rate and predicted probability for each hour from ``start`` on."""
    timestamp = F.col("timestamp_utc")
    coefficients = hourly_df.sparkSession.read.parquet(f"{model_path}/odds").first()
    log_odds = sum(
        (F.col(name) * coefficients[name] for name in _FEATURE_COLUMNS),
        F.lit(coefficients["intercept"]),
    )
    recent_df = hourly_df.filter(
        timestamp >= timestamp_literal(start - timedelta(hours=_LOOKBACK_HOURS))
    )
    return (
        _with_features(recent_df, model_path)
        .filter(timestamp >= timestamp_literal(start))
        .select(
            *HOUR_KEY,
            is_critical().alias("is_critical"),
            "base_rate",
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )
    )


def _fit_logistic_regression(training_df: DataFrame) -> dict[str, float]:
    with cached(training_df):
        if training_df.isEmpty():
            return dict.fromkeys(("intercept", *_FEATURE_COLUMNS), 0.0)
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_df)
    coefficients = zip(
        _FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True
    )
    return {"intercept": model.intercept, **dict(coefficients)}


def _with_features(hourly_df: DataFrame, model_path: str) -> DataFrame:
    """Add the logistic regression features. To avoid leakage, none uses the current hour's generation or load."""
    region_models_df = hourly_df.sparkSession.read.parquet(f"{model_path}/regions")
    predicted_balance = _BALANCE_REGRESSION.predict()
    residuals_df = hourly_df.join(region_models_df, "region").select(
        *HOUR_KEY,
        "grid_status",
        "base_rate",
        F.greatest("typical_error", F.lit(1.0)).alias("typical_error"),
        predicted_balance.alias("expected"),
        (F.col("generation_load_delta_mwh") - predicted_balance).alias("surprise"),
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        trailing_day = lookback_frame(window, _LOOKBACK_HOURS, 1)
        critical_flag = is_critical().cast("double")
        return {
            "last_surprise": previous("surprise", window, within=_LOOKBACK_HOURS),
            "mean_surprise": F.avg("surprise").over(trailing_day),
            "was_critical": F.coalesce(previous(critical_flag, window), "base_rate"),
            "lately_critical": F.coalesce(
                F.avg(critical_flag).over(trailing_day), "base_rate"
            ),
        }

    def compute_risk_score(correction: str) -> Column:
        """Scale the predicted shortfall below the Critical threshold by typical error, damping outliers with asinh."""
        shortfall = f"{STATUS_BOUNDS[CRITICAL]} - expected - coalesce({correction}, 0)"
        return F.expr(f"asinh(3 * ({shortfall}) / typical_error)")

    return with_lookback_columns(
        residuals_df, ["region"], _LOOKBACK_HOURS, build_lag_features
    ).withColumns(
        {
            "by_weather": compute_risk_score("0"),
            "by_last_hour": compute_risk_score("last_surprise"),
            "by_last_day": compute_risk_score("mean_surprise"),
            "prior": F.expr("ln((base_rate + 0.001) / (1.001 - base_rate))"),
        }
    )
