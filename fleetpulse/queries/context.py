"""Shared query helpers: the default as-of timestamp, input readers and scratch stores."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.jobs.setup import copy_tables
from fleetpulse.session import scratch_path
from fleetpulse.sources.dataset import Dataset, TableSource
from fleetpulse.sources.store import Store
from fleetpulse.tables import ISSUES, MONITORING_TABLES, Table

# Assumed snapshot time of a dataset's stored tables, unless a query is given a different `as_of`.
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def open_table_source(spark: SparkSession, data_dir: str) -> TableSource:
    """Open `data_dir` as a store snapshot if it contains a store, or as a plain dataset otherwise."""
    return (
        Store(spark, data_dir).snapshot()
        if Store.exists(spark, data_dir)
        else Dataset(spark, data_dir)
    )


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`. Stores do not contain raw feeds, so reading one from a store fails."""
    source = (
        open_table_source(spark, data_dir)
        if table in MONITORING_TABLES
        else Dataset(spark, data_dir)
    )
    return source.read(table)


def stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    if Store.exists(spark, data_dir):
        raise ValueError(
            f"A stream needs a folder in which {table.name} files arrive, and {data_dir} is a store."
        )
    return Dataset(spark, data_dir).stream(table)


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str, table: Table) -> Store:
    """Create a store seeded with a copy of `table` from the dataset."""
    store = create_empty_store(spark)
    copy_tables(open_table_source(spark, data_dir), store, table)
    return store


def stored(store: Store, table: Table) -> DataFrame:
    """Read a table from the store without its partition column."""
    return store.read(table).select(*table.columns)


def is_stored_before(cutoff: datetime) -> Column:
    """Return whether an entry or sample was stored before `cutoff`. False if `created_at` is null."""
    return coalesce(col("created_at") < timestamp_literal(cutoff), lit(False))


def with_prior_ids(rows: DataFrame, issue_id_col: str, data_dir: str) -> DataFrame:
    """Replace `issue_id_col` with `prior_id`: the issue's id in the dataset's ledger, or null for a new issue."""
    prior_ids = read(rows.sparkSession, data_dir, ISSUES).select(
        col("id").alias("prior_id")
    )
    return prior_ids.join(rows, col("prior_id") == col(issue_id_col), "right").drop(
        issue_id_col
    )


def ledger_with_prior_ids(store: Store, data_dir: str) -> DataFrame:
    return with_prior_ids(stored(store, ISSUES), "id", data_dir)
