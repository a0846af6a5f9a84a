"""Grid business rules: energy source classification and grid status thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Series names as published by the grid data source. They are matched exactly.
RENEWABLE_SOURCES = (
    "Wind Onshore",
    "Wind Offshore",
    "Photovoltaik",
    "Biomasse",
    "Wasserkraft",
    "Sonstige Erneuerbare",
)
SOURCE_COLUMNS = {
    "wind_onshore_mwh": "Wind Onshore",
    "wind_offshore_mwh": "Wind Offshore",
    "solar_mwh": "Photovoltaik",
    "lignite_mwh": "Braunkohle",
    "gas_mwh": "Erdgas",
}
TOTAL_LOAD = "Stromverbrauch Gesamt"

RENEWABLE = "Renewable"
CONVENTIONAL = "Conventional"

CRITICAL = "Critical"
SURPLUS = "Surplus"

# Exclusive upper bound on generation minus load, in MWh, for each status.
STATUS_BOUNDS = {CRITICAL: -2000, "Tight": 0, "Balanced": 2000}
GRID_STATUSES = (*STATUS_BOUNDS, SURPLUS)


def energy_class(source_name: str) -> Column:
    """Classify the six renewable sources as Renewable and anything else, including null, as Conventional."""
    quoted_names = ", ".join(f"'{name}'" for name in RENEWABLE_SOURCES)
    return F.expr(
        f"IF({source_name} IN ({quoted_names}), '{RENEWABLE}', '{CONVENTIONAL}')"
    )


def grid_status(delta_mwh: str) -> Column:
    """Map generation minus load to a grid status. A null balance maps to Surplus."""
    when_clauses = [
        f"WHEN {delta_mwh} < {bound} THEN '{status}'"
        for status, bound in STATUS_BOUNDS.items()
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE '{SURPLUS}' END")


def is_critical() -> Column:
    """Return whether ``grid_status`` is Critical."""
    return F.col("grid_status") == CRITICAL


def wind_mwh() -> Column:
    """Return the combined onshore and offshore wind output for each hour."""
    return F.col("wind_onshore_mwh") + F.col("wind_offshore_mwh")
