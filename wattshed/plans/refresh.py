"""Incrementally refresh the silver and gold tables from the raw tables.

Each merge tags the rows it writes with its ``load_no``, and each derived table records the last loads
it processed. A refresh reads the rows from later loads, recomputes only the affected hours, and rewrites
their month partitions. Unless forced, a full rebuild happens only on the first run or after an input was
overwritten. An interrupted refresh needs no recovery; the next one resumes from each table's last commit.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.frames import union_all
from wattshed.functions.months import collect_months, filter_by_keys
from wattshed.functions.nearby import prefilter_by_keys, split_by_prefilter
from wattshed.operators import gold, silver
from wattshed.plans.merge import get_last_load_no, get_rows_merged_since
from wattshed.schemas import (
    GENERATION,
    HOUR_KEY,
    LOAD,
    RAW_TABLE_NAMES,
    RAW_TABLES,
    WEATHER,
    RawTable,
)
from wattshed.session import cached, run_concurrently
from wattshed.storage.lake import GOLD_TABLE, Lake
from wattshed.storage.table import CommitMetadata, Table

LOCATIONS = "weather_locations"

# Broadcast the location registry below this file size to avoid shuffling all weather rows.
SMALL_REGISTRY_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SilverChain:
    """The clean and hourly silver tables derived from one raw table."""

    raw: RawTable
    clean_name: str
    clean: Callable[[DataFrame], DataFrame]
    hourly_name: str
    hourly: Callable[[DataFrame], DataFrame]


SILVER_CHAINS = (
    SilverChain(
        GENERATION,
        "generation_clean",
        silver.clean_generation,
        "generation_hourly",
        silver.hourly_generation,
    ),
    SilverChain(
        LOAD, "load_clean", silver.clean_load, "load_hourly", silver.hourly_load
    ),
    SilverChain(
        WEATHER,
        "weather_clean",
        silver.clean_weather,
        "weather_hourly_avg",
        silver.hourly_weather,
    ),
)


def refresh_layers(lake: Lake, full: bool = False) -> None:
    """Refresh the six silver tables, then refresh the gold table from the hourly silver tables."""
    with _RefreshRun(lake, full) as refresh:
        refresh.silver_tables()
        refresh.hourly_table(
            GOLD_TABLE,
            RAW_TABLES,
            [chain.hourly_name for chain in SILVER_CHAINS],
            gold.gold_hours,
        )


def refresh_silver(lake: Lake, full: bool = False) -> None:
    """Refresh each source's clean table and then its hourly table, processing sources concurrently."""
    with _RefreshRun(lake, full) as refresh:
        refresh.silver_tables()


def refresh_gold(lake: Lake, full: bool = False) -> None:
    """Refresh the gold table directly from the raw tables, in a single write to minimize latency."""

    def build_gold(*raw_dfs: DataFrame) -> DataFrame:
        chain_inputs = zip(SILVER_CHAINS, raw_dfs, strict=True)
        return gold.gold_hours(
            *(chain.hourly(chain.clean(df)) for chain, df in chain_inputs)
        )

    with _RefreshRun(lake, full) as refresh:
        refresh.hourly_table(GOLD_TABLE, RAW_TABLES, RAW_TABLE_NAMES, build_gold)


@dataclass(frozen=True)
class _ChangeSet:
    """The rows merged into a raw table by a range of loads, and the affected months."""

    rows: DataFrame
    months: Collection[int]


class _RefreshRun(ExitStack):
    """Context for one refresh. Each change set is computed once and cached for all tables until exit."""

    def __init__(self, lake: Lake, full: bool):
        super().__init__()
        self._lake, self._full = lake, full
        self._inputs = {
            name: lake.table(name) for name in (*RAW_TABLE_NAMES, LOCATIONS)
        }
        self._merged: dict[tuple[RawTable, int], _ChangeSet] = {}

    def silver_tables(self) -> None:
        def refresh_chain(chain: SilverChain) -> None:
            self.clean_table(chain)
            self.hourly_table(
                chain.hourly_name, [chain.raw], [chain.clean_name], chain.hourly
            )

        run_concurrently(
            self._lake.spark,
            *(partial(refresh_chain, chain) for chain in SILVER_CHAINS),
        )

    def clean_table(self, chain: SilverChain) -> None:
        """Delete earlier versions of the newly merged rows and insert those that pass cleaning."""
        target = self._lake.table(chain.clean_name)
        notes = self._notes([chain.raw])
        if self._is_outdated(target, notes):
            target.replace(
                chain.clean(self._lake.read(chain.raw.name)),
                notes,
                rebalance=self._are_small([chain.raw]),
            )
        for changes in self._unseen(target, [chain.raw]):
            merge_keys = changes.rows.select(*chain.raw.merge_key)
            record_ids = changes.rows.select("record_id")
            _replace_rows(
                target,
                merge_keys,
                record_ids,
                chain.clean(changes.rows),
                changes.months,
                notes,
            )

    def hourly_table(
        self,
        name: str,
        raw_tables: Sequence[RawTable],
        sources: Sequence[str],
        transform: Callable[..., DataFrame],
    ) -> None:
        """Recompute the hours affected by new merges from ``sources``, deleting hours that no longer exist."""
        target = self._lake.table(name)
        notes = self._notes(raw_tables)
        if self._is_outdated(target, notes):
            source_dfs = (
                self._with_region(self._lake.read(source)) for source in sources
            )
            target.replace(
                transform(*source_dfs), notes, rebalance=self._are_small(raw_tables)
            )
        if pending := self._unseen(target, raw_tables):
            months = {month for changes in pending for month in changes.months}
            changed_keys = union_all(
                self._with_region(changes.rows).select(*HOUR_KEY) for changes in pending
            )
            hours = changed_keys.dropna().distinct()
            recomputed_df = transform(
                *(self._rows_of(source, hours, months) for source in sources)
            )
            _replace_rows(target, hours, hours, recomputed_df, months, notes)

    def _rows_of(
        self, name: str, hours: DataFrame, months: Collection[int]
    ) -> DataFrame:
        """Read a table's rows for ``hours``. Weather is prefiltered by location before the registry join."""

        def read_months(selected_months: Collection[int] | None) -> DataFrame:
            df = self._lake.read(name, selected_months)
            if WEATHER.series in df.columns:
                df = prefilter_by_keys(
                    df,
                    hours.join(self._locations(), "region").select(*WEATHER.merge_key),
                )
            return self._with_region(df)

        return filter_by_keys(read_months, hours, months)

    def _with_region(self, rows: DataFrame) -> DataFrame:
        return (
            silver.with_region(rows, self._locations())
            if WEATHER.series in rows.columns
            else rows
        )

    def _locations(self) -> DataFrame:
        registry = self._inputs[LOCATIONS]
        return (
            F.broadcast(registry.read())
            if registry.is_smaller_than(SMALL_REGISTRY_BYTES)
            else registry.read()
        )

    def _notes(self, raw_tables: Sequence[RawTable]) -> CommitMetadata:
        input_names = [table.name for table in raw_tables] + (
            [LOCATIONS] if WEATHER in raw_tables else []
        )
        return {
            "origins": {name: self._inputs[name].origin for name in input_names},
            "loads": {
                table.name: get_last_load_no(self._inputs[table.name])
                for table in raw_tables
            },
        }

    def _are_small(self, raw_tables: Sequence[RawTable]) -> bool:
        return all(self._inputs[table.name].is_small for table in raw_tables)

    def _is_outdated(self, target: Table, notes: CommitMetadata) -> bool:
        return self._full or target.notes.get("origins") != notes["origins"]

    def _unseen(
        self, target: Table, raw_tables: Sequence[RawTable]
    ) -> list[_ChangeSet]:
        watermarks = [
            (table, target.notes["loads"][table.name]) for table in raw_tables
        ]
        return [
            self._merged_after(table, load_no)
            for table, load_no in watermarks
            if load_no < get_last_load_no(self._inputs[table.name])
        ]

    def _merged_after(self, table: RawTable, load_no: int) -> _ChangeSet:
        if (table, load_no) not in self._merged:
            df = self.enter_context(
                cached(
                    get_rows_merged_since(self._inputs[table.name], load_no).drop(
                        "is_new"
                    )
                )
            )
            self._merged[table, load_no] = _ChangeSet(df, collect_months(df))
        return self._merged[table, load_no]


def _replace_rows(
    target: Table,
    prefilter_keys: DataFrame,
    delete_keys: DataFrame,
    rows: DataFrame,
    months: Collection[int],
    notes: CommitMetadata,
) -> None:
    """Within ``months``, delete the stored rows that match ``delete_keys`` and insert ``rows``.

    ``prefilter_keys`` must cover every row to be deleted.
    """
    candidates_df, unchanged_df = split_by_prefilter(
        target.read(months), prefilter_keys
    )
    retained_df = candidates_df.join(delete_keys, delete_keys.columns, "left_anti")
    target.replace_months(
        target.write(rows.unionByName(retained_df), carried=unchanged_df), months, notes
    )
