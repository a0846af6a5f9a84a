"""The semantic model: the facts, dimensions and metrics that analysts can query on the gold table.

A fact is an hourly column that can be aggregated with sum, avg, min or max. A metric is a formula
over sums of facts, which keeps it correct at every grain: a month's renewable share is its
renewable energy divided by its total generation, not the mean of its hourly shares.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattshed.functions.clock import period_start
from wattshed.functions.numbers import percent

AGGREGATES = ("sum", "avg", "min", "max")
GRAINS = ("day", "week", "month", "year")


class SemanticError(ValueError):
    """Raised when a name is not declared in the model, or the model doesn't match its table's schema."""


@dataclass(frozen=True)
class Metric:
    """A formula that takes the sum of each of its facts, in order."""

    facts: tuple[str, ...]
    formula: Callable[..., Column]

    def aggregate(self) -> Column:
        """Return the aggregate expression that computes the metric for a group."""
        return self.formula(*map(F.sum, self.facts))


@dataclass(frozen=True)
class SemanticModel:
    """Facts, dimensions and metrics of a table with one row per region and timestamp."""

    description: str
    facts: tuple[str, ...]
    dimensions: tuple[str, ...]
    metrics: Mapping[str, Metric]

    def validate(self, hours: DataFrame) -> None:
        """Validate the model against the schema of ``hours``, raising :class:`SemanticError` with all errors."""
        column_types = {field.name: field.dataType for field in hours.schema}
        errors = [
            f"no column {name}"
            for name in ("region", *self.dimensions)
            if name not in column_types
        ]
        errors += [
            f"fact {name} is no numeric column"
            for name in self.facts
            if not isinstance(column_types.get(name), NumericType)
        ]
        errors += [
            f"metric {name} uses the undeclared fact {fact}"
            for name, metric in self.metrics.items()
            for fact in metric.facts
            if fact not in self.facts
        ]
        if errors:
            raise SemanticError("; ".join(errors))

    def query(
        self,
        hours: DataFrame,
        metrics: Sequence[str] = (),
        facts: Mapping[str, str] | None = None,
        by: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Group by region and ``by``, and return ``hour_count``, the aggregated facts and the metrics.

        Args:
            facts: the aggregate to apply to each fact, such as ``{"solar_mwh": "max"}``.
            by: dimensions or time grains. A grain produces a column such as ``month_start``.
            where: a filter applied to the hourly rows before aggregation.
        """
        facts = facts or {}
        _validate_names("metric", metrics, list(self.metrics))
        _validate_names("fact", facts, self.facts)
        _validate_names("aggregate", facts.values(), AGGREGATES)
        _validate_names("dimension", by, (*self.dimensions, *GRAINS))
        group_cols = [
            period_start(name).alias(f"{name}_start") if name in GRAINS else name
            for name in by
        ]
        filtered_df = hours if where is None else hours.filter(where)
        return filtered_df.groupBy("region", *group_cols).agg(
            F.count("*").alias("hour_count"),
            *(
                F.expr(f"{aggregate}({fact})").alias(fact)
                for fact, aggregate in facts.items()
            ),
            *(self.metrics[name].aggregate().alias(name) for name in metrics),
        )


def _validate_names(
    kind: str, names: Iterable[str], allowed_names: Sequence[str]
) -> None:
    for name in names:
        if name not in allowed_names:
            raise SemanticError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed_names)}"
            )


ENERGY_MODEL = SemanticModel(
    description="How each region's grid was supplied and loaded, hour by hour, and in what weather.",
    facts=(
        "total_generation_mwh",
        "renewable_mwh",
        "conventional_mwh",
        "wind_onshore_mwh",
        "wind_offshore_mwh",
        "solar_mwh",
        "lignite_mwh",
        "gas_mwh",
        "total_load_mwh",
        "avg_temperature",
        "avg_wind_speed",
        "avg_solar_radiation",
    ),
    dimensions=("timestamp_utc", "grid_status"),
    metrics={
        "renewable_share_pct": Metric(
            ("renewable_mwh", "total_generation_mwh"), percent
        ),
        "generation_load_delta_mwh": Metric(
            ("total_generation_mwh", "total_load_mwh"),
            lambda generation, load: generation - load,
        ),
    },
)
