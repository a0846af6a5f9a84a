"""Idempotent writes: apply each load at most once, even if its job is rerun.

Each table records a high-water mark per feed. The mark is committed atomically with the rows, so a
restarted job can determine the remaining work from the table alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.storage.table import Table


@dataclass(frozen=True)
class AtomicLoad:
    """A load that is committed atomically to each table.

    Attributes:
        marks: this load's sequence number per feed, such as a streaming batch ID. A load without
            marks is always treated as new.
    """

    marks: Mapping[str, int] = field(default_factory=dict)

    def is_in(self, table: Table) -> bool:
        """Return whether this load has already been committed to the table."""
        return bool(self.marks) and all(
            table.notes.get(feed, -1) >= mark for feed, mark in self.marks.items()
        )


NEW_LOAD = AtomicLoad()


def append_if_absent(
    log_table: Table, df: DataFrame, key_columns: Sequence[str] | None = None
) -> None:
    """Append the rows not already in ``log_table``, matching on ``key_columns`` (all columns by default)."""
    if log_table.exists:
        join_key = F.struct(*(key_columns or df.columns))
        df = df.join(
            log_table.read().select(join_key.alias("logged")),
            join_key == F.col("logged"),
            "left_anti",
        )
    log_table.append(df)
