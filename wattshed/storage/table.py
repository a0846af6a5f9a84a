"""A versioned table made of plain Parquet directories and a manifest that lists the current ones.

Rows are always written to a new directory. Committing a manifest makes them visible atomically with
the job's commit metadata, such as the last load it processed, so a failed job leaves the table
unchanged. A table partitioned by month has one directory per month, and reading it is a plain scan.

Nothing is overwritten or deleted. Each commit writes a new manifest version, and the latest is current.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from wattshed.functions.frames import union_all
from wattshed.functions.months import in_months, is_in_months, month_key
from wattshed.session import unsorted_writes
from wattshed.storage.files import Folder

CommitMetadata = Mapping[str, Any]

_MONTH_PARTITION_COLUMN = "stored_month"

# Writer version 2 delta-encodes sequential IDs and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_MAX_LONG_PRECISION = 18
SMALL_TABLE_BYTES = 2**20


def get_parquet_options(schema: StructType) -> dict[str, str]:
    """Return Parquet write options that minimize file size.

    Dictionary encoding is disabled for high-precision decimals, which hold sums that rarely repeat.
    """
    decimal_fields = (
        column for column in schema if isinstance(column.dataType, DecimalType)
    )
    high_precision_cols = (
        column.name
        for column in decimal_fields
        if column.dataType.precision > _MAX_LONG_PRECISION
    )
    return _PARQUET_OPTIONS | {
        f"parquet.enable.dictionary#{name}": "false" for name in high_precision_cols
    }


@dataclass(frozen=True)
class UncommittedWrite:
    """Rows written to a directory that the manifest does not reference yet."""

    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class _Manifest:
    """The schema, data directories and commit metadata of one table version.

    Attributes:
        origin: the directory of the last full overwrite.
        folders: the unpartitioned data directories.
        months: each month's partition directory, which supersedes its rows in ``folders``; null if empty.
    """

    schema: Mapping[str, Any] = field(default_factory=dict)
    origin: str = ""
    folders: Sequence[str] = ()
    months: Mapping[str, str | None] = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)


class Table:
    """A snapshot of a table taken when opened, plus the commits made through this instance.

    Args:
        by_month: whether the table is partitioned by the month of ``timestamp_utc``.
    """

    def __init__(self, spark: SparkSession, path: str, by_month: bool = False):
        self.spark = spark
        self.by_month = by_month
        self._folder = Folder(spark, path)
        self._open()

    @property
    def exists(self) -> bool:
        return self._switches > 0

    @property
    def notes(self) -> CommitMetadata:
        return self._pointer.notes

    @property
    def origin(self) -> str:
        """An identifier that changes on every full overwrite."""
        return self._pointer.origin

    @property
    def folders(self) -> list[str]:
        """The data directories of the current snapshot."""
        return [
            self._path(name)
            for name in (*self._pointer.folders, *self._pointer.months.values())
            if name
        ]

    @property
    def is_small(self) -> bool:
        """Whether shuffling the whole table is cheaper than having one file per task and month."""
        return self.is_smaller_than(SMALL_TABLE_BYTES)

    def is_smaller_than(self, size: int) -> bool:
        """Return whether the current data files total fewer than ``size`` bytes."""
        folder_sizes = (Folder(self.spark, path).size() for path in self.folders)
        return all(total < size for total in accumulate(folder_sizes))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. They can be deleted once no job is using them."""
        pattern = f"rows-*/{_MONTH_PARTITION_COLUMN}=*" if self.by_month else "rows-*"
        return sorted(
            set(map(self._path, self._folder.names(pattern))) - set(self.folders)
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``months`` (YYYYMM integers such as 202603)."""
        if not self.exists:
            raise FileNotFoundError(f"{self._folder.path} has not been written yet")
        schema = StructType.fromJson(self._pointer.schema)
        partitions = self._pointer.months
        requested_folders = (
            partitions.values()
            if months is None
            else (partitions.get(str(month)) for month in set(months))
        )
        month_folders = [folder for folder in requested_folders if folder]
        unpartitioned_months = (
            None
            if months is None
            else [month for month in months if str(month) not in partitions]
        )
        if not self._pointer.folders or unpartitioned_months == []:
            return self._scan(month_folders, schema)
        unpartitioned_df = in_months(
            self._scan(self._pointer.folders, schema), unpartitioned_months
        ).filter(~is_in_months(partitions))
        return (
            union_all([unpartitioned_df, self._scan(month_folders, schema)])
            if month_folders
            else unpartitioned_df
        )

    def write(
        self, rows: DataFrame, rebalance: bool = True, carried: DataFrame | None = None
    ) -> UncommittedWrite:
        """Write rows to a new directory without committing them.

        Rebalancing produces a few evenly sized files regardless of skew across months. Disable it only
        if the input partitions are already well sized; each produces one file per month it contains.
        ``carried`` holds existing rows of this table to rewrite alongside ``rows``. They bypass the
        shuffle unless the table is small.
        """
        if carried is not None and self.is_small:
            rows, carried = rows.unionByName(carried), None
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        partition_cols = [_MONTH_PARTITION_COLUMN] if self.by_month else []
        partition_exprs = {name: month_key() for name in partition_cols}
        output_df = rows.withColumns(partition_exprs)
        if rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        if carried is not None:
            output_df = output_df.unionByName(carried.withColumns(partition_exprs))
        with unsorted_writes(output_df.sparkSession):
            output_df.write.options(**get_parquet_options(rows.schema)).parquet(
                self._path(folder), partitionBy=partition_cols
            )
        return UncommittedWrite(
            folder, self._scan([folder], rows.schema).drop(_MONTH_PARTITION_COLUMN)
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Initialize the table as a shallow clone of the Parquet files at ``path``, which are never modified."""
        folder = Folder(self.spark, path).absolute_path()
        self._switch(_Manifest(schema.jsonValue(), folder, [folder]))

    def replace(
        self,
        rows: DataFrame | UncommittedWrite,
        notes: CommitMetadata | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with ``rows`` and all its commit metadata with ``notes``."""
        pending_write = (
            rows if isinstance(rows, UncommittedWrite) else self.write(rows, rebalance)
        )
        folder = pending_write.folder
        folders, months = (
            ([], self._months_in(folder)) if self.by_month else ([folder], {})
        )
        self._switch(
            _Manifest(
                pending_write.rows.schema.jsonValue(),
                folder,
                folders,
                months,
                notes or {},
            )
        )

    def replace_months(
        self,
        rows: DataFrame | UncommittedWrite,
        months: Collection[int],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the ``months`` partitions with ``rows``, preserving other partitions and commit metadata."""
        pending_write = rows if isinstance(rows, UncommittedWrite) else self.write(rows)
        cleared_months = dict.fromkeys(map(str, months))
        written_months = self._months_in(pending_write.folder)
        if not self.by_month or not written_months.keys() <= cleared_months.keys():
            raise ValueError(
                f"{self._folder.path} can only be given the rows of the months to replace"
            )
        self._amend(
            pending_write,
            notes,
            months={**self._pointer.months, **cleared_months, **written_months},
        )

    def append(
        self, rows: DataFrame | UncommittedWrite, notes: CommitMetadata | None = None
    ) -> None:
        """Append rows to an unpartitioned log table, creating it if needed.

        The manifest is reloaded before committing because other jobs may have appended in the meantime.
        """
        if self.by_month:
            raise ValueError(
                f"{self._folder.path} takes whole months, not appended rows"
            )
        pending_write = rows if isinstance(rows, UncommittedWrite) else self.write(rows)
        self._open()
        self._amend(
            pending_write, notes, folders=[*self._pointer.folders, pending_write.folder]
        )

    def _open(self) -> None:
        self._switches = self._folder.count("pointer/*.json")
        manifest_json = (
            self._folder.read_text(f"pointer/{self._switches:08d}.json")
            if self._switches
            else "{}"
        )
        self._pointer = _Manifest(**json.loads(manifest_json))

    def _amend(
        self,
        pending_write: UncommittedWrite,
        notes: CommitMetadata | None,
        **changes: Any,
    ) -> None:
        schema = pending_write.rows.schema.jsonValue()
        self._switch(
            replace(
                self._pointer,
                schema=schema,
                notes={**self.notes, **(notes or {})},
                **changes,
            )
        )

    def _switch(self, manifest: _Manifest) -> None:
        temp_path = f"pointer/{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(asdict(manifest)))
        self._folder.publish(temp_path, f"pointer/{self._switches + 1:08d}.json")
        self._switches, self._pointer = self._switches + 1, manifest

    def _months_in(self, folder: str) -> dict[str, str]:
        return {
            name.rpartition("=")[2]: name
            for name in self._folder.names(f"{folder}/{_MONTH_PARTITION_COLUMN}=*")
        }

    def _path(self, folder: str) -> str:
        """Resolve a manifest entry to a path. The table's own directories are relative so a lake can be moved."""
        return f"{self._folder.path}/{folder}" if folder.startswith("rows-") else folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))
