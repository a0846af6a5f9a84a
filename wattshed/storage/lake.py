"""Data lake layout: bronze, silver and gold tables under one root directory."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattshed.schemas import AUDIT_COLUMNS
from wattshed.session import new_scratch_path
from wattshed.storage.files import Folder
from wattshed.storage.table import Table

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLE = "energy_weather_hourly"


@dataclass(frozen=True)
class TableLayout:
    """A table's parent directory in the lake and whether it is partitioned by month."""

    folder: str
    by_month: bool = False


_RAW, _REFINED, _UNIFIED = (TableLayout(layer, by_month=True) for layer in LAYERS)

TABLE_LAYOUTS = {
    "filter_ref": TableLayout("bronze"),
    "weather_locations": TableLayout("bronze"),
    "grid_generation_raw": _RAW,
    "grid_load_raw": _RAW,
    "weather_raw": _RAW,
    "value_history": TableLayout("bronze"),
    "generation_clean": _REFINED,
    "load_clean": _REFINED,
    "weather_clean": _REFINED,
    "generation_hourly": _REFINED,
    "load_hourly": _REFINED,
    "weather_hourly_avg": _REFINED,
    GOLD_TABLE: _UNIFIED,
    "matched_hours": _UNIFIED,
    "latest_readings": TableLayout("gold"),
    "critical_alerts": TableLayout("gold"),
    "grid_stage": TableLayout("staging"),
    "weather_stage": TableLayout("staging"),
    "grid_points": TableLayout("staging"),
    "weather_points": TableLayout("staging"),
    "streamed_grid_points": TableLayout("staging"),
    "streamed_weather_points": TableLayout("staging"),
    "landed_points": TableLayout("staging"),
    "landed_replies": TableLayout("staging"),
    "merge_preview": TableLayout("staging"),
    "waiting_replies": TableLayout("staging"),
    "taken_replies": TableLayout("monitoring"),
    "load_log": TableLayout("monitoring"),
    "quarantine": TableLayout("monitoring"),
    "skipped_requests": TableLayout("monitoring"),
    "untimed_weather": TableLayout("monitoring"),
    "rejected_rows": TableLayout("monitoring"),
    "lost_hours": TableLayout("monitoring"),
    "quality_history": TableLayout("monitoring"),
    "quality_by_run": TableLayout("monitoring"),
    "run_quality": TableLayout("monitoring"),
}


@dataclass(frozen=True)
class Lake:
    """A stateless handle to the tables, streaming checkpoints and models under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the session's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def exists(self) -> bool:
        """Whether a lake has been initialized under ``root``."""
        return Folder(self.spark, self.root).count(LAYERS[0]) > 0

    def create_layers(self) -> None:
        folder = Folder(self.spark, self.root)
        for layer in LAYERS:
            folder.make(layer)

    def table(self, name: str) -> Table:
        """Open the current snapshot of a table."""
        layout = TABLE_LAYOUTS[name]
        return Table(self.spark, f"{self.root}/{layout.folder}/{name}", layout.by_month)

    def tables(self) -> list[Table]:
        """Open all existing tables and logs."""
        candidates = (
            open_table(name)
            for name in TABLE_LAYOUTS
            for open_table in (self.table, self.held, self.refused, self.removed)
        )
        return [table for table in candidates if table.exists]

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows without the merge audit columns, optionally limited to ``months``."""
        return self.table(name).read(months).drop(*AUDIT_COLUMNS)

    def held(self, name: str) -> Table:
        """Open the older rows from the staging table ``name`` that are deferred to a separate merge."""
        return Table(self.spark, f"{self.root}/held/{name}")

    def refused(self, name: str) -> Table:
        """Open the log of rows rejected while loading the table ``name``."""
        return Table(self.spark, f"{self.root}/refused/{name}")

    def removed(self, name: str) -> Table:
        """Open the log of rows that repairs deleted from the table ``name``."""
        return Table(self.spark, f"{self.root}/removed/{name}")

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/streams/{stream_name}"

    def model_path(self, model_name: str) -> str:
        return f"{self.root}/models/{model_name}"
