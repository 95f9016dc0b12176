"""Read a directory of Parquet tables using their declared schemas."""

from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.clock import timestamp_literal, filter_time_range
from fleetpulse.sources.shared_folder import escape_glob
from fleetpulse.tables import LOG_ENTRIES, SYSTEM_METRICS, Table

# Approximate cap on Parquet input per micro-batch, so that processing a backlog does not overload the cluster.
MAX_BATCH_BYTES = 256 * 2**30


class TableSource(Protocol):
    """Interface for reading tables from a dataset, a store, a store snapshot or a database."""

    def read(self, table: Table) -> DataFrame: ...


class PointInTimeSource(NamedTuple):
    """A source that excludes log entries and metric samples timestamped after `moment`, for historical reports.

    Lookback windows have no upper bound of their own. The ledger keeps no history, so its current state is returned.
    """

    source: TableSource
    moment: datetime

    def read(self, table: Table) -> DataFrame:
        time_col = {
            LOG_ENTRIES: "log_timestamp",
            SYSTEM_METRICS: "metric_timestamp",
        }.get(table)
        df = self.source.read(table)
        return (
            filter_time_range(df, time_col, last=timestamp_literal(self.moment))
            if time_col
            else df
        )


class DataFrameSource(dict[Table, DataFrame]):
    """A table source backed by existing DataFrames."""

    def read(self, table: Table) -> DataFrame:
        return self[table]


class Dataset:
    """Tables stored at `<folder>/<name>.parquet`, each either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self._path(table))

    def read_as_written(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, for input that has not been validated yet."""
        return self.spark.read.parquet(self._path(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files as they arrive, oldest first."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        )
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        pattern = f"{escape_glob(self.folder)}/{{{table.name}.parquet}}"
        # By default Spark skips files a week older than the newest one, but late-arriving files must still be read.
        return (
            self.spark.readStream.schema(table.ddl)
            .options(maxFileAge="36500d", **limit)
            .parquet(pattern)
        )

    def _path(self, table: Table) -> str:
        return f"{escape_glob(self.folder)}/{table.name}.parquet"
