"""File feeds: landing directories that receive staged rows or API responses as numbered Parquet batches."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.clock import timestamp_literal
from wattshed.schemas import SCHEMAS
from wattshed.storage.files import Folder
from wattshed.storage.table import get_parquet_options


@dataclass(frozen=True)
class Feed:
    """A landing directory for the input table ``table_name``."""

    spark: SparkSession
    path: str
    table_name: str

    def deliver(self, df: DataFrame) -> None:
        """Publish a batch of files atomically by writing to a temporary directory and renaming it."""
        folder = Folder(self.spark, self.path)
        temp_dir = f"incoming-{uuid4().hex}"
        df.write.options(**get_parquet_options(df.schema)).parquet(
            f"{self.path}/{temp_dir}"
        )
        folder.publish(temp_dir, f"drop-{folder.count('drop-*'):08d}")

    def read(self) -> DataFrame:
        """Read all rows published so far."""
        return self.spark.read.schema(SCHEMAS[self.table_name]).parquet(
            f"{self.path}/drop-*"
        )

    def stream(self) -> DataFrame:
        """Read the feed as a stream with its declared schema.

        ``maxFilesPerTrigger`` is unset, so a micro-batch contains whole file batches and never splits a run.
        """
        return self.spark.readStream.schema(SCHEMAS[self.table_name]).parquet(
            f"{self.path}/drop-*"
        )

    def replay(
        self,
        backlog_df: DataFrame,
        start_query: Callable[[DataFrame], StreamingQuery],
        whole_runs: bool = False,
    ) -> None:
        """Replay a backlog in arrival order, in up to two batches.

        ``start_query`` starts a query that stops after processing all available data. It is called
        once per batch, so the second call resumes from the checkpoint.
        """
        for batch_df in split_backlog(backlog_df, whole_runs):
            self.deliver(batch_df)
            start_query(self.stream()).awaitTermination()


def split_backlog(backlog_df: DataFrame, whole_runs: bool = False) -> list[DataFrame]:
    """Split a backlog into earlier and later runs.

    A single run is split on its first column instead, unless ``whole_runs`` is set or that column is constant.
    """
    run_at = F.col("run_at")
    sequence_col = F.col(backlog_df.columns[0])
    first_run, last_run, first_id, last_id = backlog_df.agg(
        F.min(run_at), F.max(run_at), F.min(sequence_col), F.max(sequence_col)
    ).first()
    if first_run != last_run:
        is_first_half = run_at <= timestamp_literal(
            first_run + (last_run - first_run) // 2
        )
    elif first_id != last_id and not whole_runs:
        is_first_half = sequence_col <= (first_id + last_id) // 2
    else:
        return [backlog_df]
    return [backlog_df.filter(is_first_half), backlog_df.filter(~is_first_half)]
