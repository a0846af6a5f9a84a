"""Seed data for a new lake: filters and weather locations for the German national grid."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.schemas import RAW_TABLE_NAMES, SCHEMAS

# The published hourly series of the German grid: id, name and category.
NATIONAL_FILTERS = (
    (410, "Stromverbrauch Gesamt", "Load"),
    (1223, "Braunkohle", "Generation"),
    (1224, "Kernenergie", "Generation"),
    (1225, "Wind Offshore", "Generation"),
    (1226, "Wasserkraft", "Generation"),
    (1227, "Sonstige Konventionelle", "Generation"),
    (1228, "Sonstige Erneuerbare", "Generation"),
    (4066, "Biomasse", "Generation"),
    (4067, "Wind Onshore", "Generation"),
    (4068, "Photovoltaik", "Generation"),
    (4069, "Steinkohle", "Generation"),
    (4070, "Pumpspeicher", "Generation"),
    (4071, "Erdgas", "Generation"),
    (4359, "Residuallast", "Load"),
    (4387, "Pumpspeicher Verbrauch", "Load"),
)

# Cities averaged to represent national weather: name, region, latitude and longitude.
NATIONAL_LOCATIONS = (
    ("Berlin", "DE", 52.52, 13.41),
    ("Hamburg", "DE", 53.55, 10.00),
    ("München", "DE", 48.14, 11.58),
)


def create_national_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Create the initial bronze DataFrames: national filters, locations and empty raw tables."""
    seed_rows = {
        "filter_ref": [(*entry, "MWh") for entry in NATIONAL_FILTERS],
        "weather_locations": list(NATIONAL_LOCATIONS),
        **{name: [] for name in RAW_TABLE_NAMES},
    }
    return {
        name: spark.createDataFrame(seed_rows[name], SCHEMAS[name])
        for name in seed_rows
    }
