"""The monitoring store: Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, `<table>/load=<id>/`. The job then publishes a small manifest listing each
table's current folders and the loads applied so far. Readers use the latest manifest, so they never see a partial
commit, and a rerun can detect that its load was already applied. Nothing is overwritten or deleted;
`Store.unused_folders` lists the candidates for a cleanup policy.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fleetpulse.plans.positions import RowNumbers
from fleetpulse.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    run_concurrently,
    configure_file_io,
)
from fleetpulse.sources.manifest import (
    Load,
    Manifest,
    Manifests,
    Partitions,
    partition_of,
)
from fleetpulse.sources.shared_folder import SharedFolder, escape_glob
from fleetpulse.tables import Field, Partitioning, Table

logger = logging.getLogger(__name__)

_MAX_ATTEMPTS = 5

# Folder name prefixes: the first applies to all writes, the second marks compaction output.
_LOAD_PREFIX = "load="
_COMPACTED_PREFIX = "load=compacted-"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has changed rows that this transaction read or intended to replace."""


class Store:
    """A collection of tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        configure_file_io(spark)
        self.spark = spark
        self.files = SharedFolder(spark, str(root))
        self.root = self.files.root
        self.manifests = Manifests(self.files)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Manifests(SharedFolder(spark, str(root))).latest().version > 0

    def snapshot(self) -> "Snapshot":
        return Snapshot(self, self.manifests.latest())

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use `snapshot` for consistent reads across several tables."""
        return self.snapshot().read(table)

    def commit(
        self, apply_changes: Callable[["Transaction"], object], load: Load | None = None
    ) -> None:
        """Run `apply_changes` in a transaction, retrying on conflict. Do nothing if `load` was already applied."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            manifest = self.manifests.latest()
            try:
                if not manifest.has_applied(load):
                    Transaction(self, manifest, load).run(apply_changes)
                return
            except ConcurrentModificationError:
                if not attempts_left:
                    raise
                logger.warning(
                    "Another job changed %s meanwhile; trying again.", self.root
                )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_checkpoints/{self.manifests.latest().generation}/{stream_name}"

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: replaced data, failed attempts, and the output of jobs still running."""
        unused = []
        for table_name, live_folders in self.manifests.latest().folders.items():
            for load_folder in self.files.subfolders(table_name):
                data_folders = [
                    f"{load_folder}/{subfolder}"
                    for subfolder in self.files.subfolders(
                        f"{table_name}/{load_folder}"
                    )
                ] or [load_folder]
                unused += [
                    f"{self.root}/{table_name}/{folder}"
                    for folder in sorted(set(data_folders).difference(live_folders))
                ]
        return unused


class Snapshot:
    """A consistent view of all tables in a store as of one commit."""

    def __init__(self, store: Store, manifest: Manifest):
        self.store, self.version = store, manifest.version
        self._manifest = manifest

    def read(
        self, table: Table, partitions: Partitions = None, after: int = 0
    ) -> DataFrame:
        """Read a table, or only the rows written after version `after`, including any partition column.

        Returns an empty DataFrame if the table has never been written.
        """
        return self._read_folders(
            table, self._manifest.folders_of(table.name, partitions, after)
        )

    def table_names(self) -> list[str]:
        return sorted(self._manifest.folders)

    def table(self, table_name: str) -> Table:
        """Return a stored table's schema and partitioning, for tools that work on any table."""
        columns = tuple(
            Field(*column) for column in self._manifest.columns[table_name].items()
        )
        partition_spec = self._manifest.partitioned_by.get(table_name)
        return Table(
            table_name,
            columns,
            (
                Partitioning(*partition_spec, value=lambda: col(partition_spec[0]))
                if partition_spec
                else None
            ),
        )

    def paths(self, table_name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, for external readers."""
        return [
            self._path(table_name, folder)
            for folder in self._manifest.folders_of(table_name)
        ]

    def partitions(self, table: Table, after: int = 0) -> list[str]:
        """Return the partition value of each table folder. A value appears once for every load that wrote to it."""
        return [
            partition_of(folder)
            for folder in self._manifest.folders_of(table.name, after=after)
        ]

    def rewritten(self, table: Table, after: int) -> set[str]:
        """Return the partitions in which data written after version `after` may repeat earlier rows."""
        new_folders = self._manifest.folders_of(table.name, after=after)
        partitions_with_old_data = set(
            map(
                partition_of,
                set(self._manifest.folders_of(table.name)).difference(new_folders),
            )
        )
        compacted_partitions = {
            partition_of(folder)
            for folder in new_folders
            if folder.startswith(_COMPACTED_PREFIX)
        }
        return compacted_partitions | (
            set(map(partition_of, new_folders)) - partitions_with_old_data
        )

    def last_load(self, source: str) -> int | None:
        """Return the sequence number of the source's latest applied load, or None if there is none."""
        return self._manifest.loads.get(source)

    def last_writer(self, table: Table) -> str | None:
        """Return the source of the load that last changed the table's rows, or None if that change had no load."""
        return self._manifest.writers.get(table.name)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        column_types = {
            column.name: column.type
            for column in (*table.fields, table.partitioning)
            if column
        }
        if not folders:
            # The optimizer treats this as an empty relation and prunes joins and unions with it from the plan.
            null_columns = ", ".join(
                f"cast(null as {type_name}) as `{name}`"
                for name, type_name in column_types.items()
            )
            return self.store.spark.sql(f"select {null_columns} limit 0")
        ddl = ", ".join(
            f"`{name}` {type_name}"
            for name, type_name in {**column_types, "load": "string"}.items()
        )
        reader = self.store.spark.read.schema(ddl).option(
            "basePath", f"{self.store.root}/{table.name}"
        )
        return reader.parquet(
            *(escape_glob(self._path(table.name, folder)) for folder in folders)
        ).select(*column_types)

    def _path(self, table_name: str, folder: str) -> str:
        return f"{self.store.root}/{table_name}/{folder}"


class _FolderReplacement(NamedTuple):
    """A staged table change: the folders to drop and the write that produces the folders to add."""

    table: Table
    dropped: set[str]
    write: Callable[[], list[str]]
    changes_rows: bool = True


class Transaction(Snapshot):
    """One job's staged changes. Reads see the starting snapshot; writes run concurrently at commit time.

    The transaction is retried if another job changes data it has read. Reads through `stored` are exempt from this
    conflict check.
    """

    def __init__(self, store: Store, manifest: Manifest, load: Load | None):
        super().__init__(store, manifest)
        self.load = load
        self.stored = Snapshot(store, manifest)
        self._loads = [load] if load else []
        self._swaps: list[_FolderReplacement] = []
        self._relied_on: list[tuple[str, Partitions]] = []
        self._replaced_whole: set[str] = set()
        self._cached: list[DataFrame] = []
        self._starts_over = False

    def read(
        self, table: Table, partitions: Partitions = None, after: int = 0
    ) -> DataFrame:
        self._relied_on.append((table.name, partitions))
        return super().read(table, partitions, after)

    def record(self, load: Load) -> None:
        """Record a job's progress in the same commit as its changes."""
        self._loads.append(load)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, partitions=())

    def append_now(
        self, table: Table, rows: DataFrame, where: Column, otherwise: Table
    ) -> DataFrame:
        """Eagerly append rows matching `where` to a partitioned table and the rest to `otherwise`, in one pass.

        Returns the matching rows, read back from storage to avoid recomputation, including any columns that are not
        in the table's schema.
        """
        partitioning = table.partitioning
        folder = _LOAD_PREFIX + uuid.uuid4().hex
        files = self.store.files
        added_folders = self._write_partitions(
            table,
            rows.withColumn(partitioning.name, when(where, partitioning.value())),
            folder,
        )
        self._swaps.append(_FolderReplacement(table, set(), lambda: added_folders))
        if files.exists(
            unmatched_folder := f"{table.name}/{folder}/{partitioning.name}={_NULL_PARTITION}"
        ):
            files.move(unmatched_folder, f"{otherwise.name}/{folder}")
            self._swaps.append(_FolderReplacement(otherwise, set(), lambda: [folder]))
        reader = self.store.spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self._path(table.name, folder)))

    def replace(
        self, table: Table, rows: DataFrame | None, partitions: Partitions = None
    ) -> None:
        """Drop the given partitions, or the whole table, and append any `rows`, which may belong to any partition."""
        if partitions is None:
            self._replaced_whole.add(table.name)
        self._relied_on.append((table.name, partitions))
        dropped_folders = set(self._manifest.folders_of(table.name, partitions))
        self._swaps.append(
            _FolderReplacement(
                table,
                dropped_folders,
                partial(self._write, table, rows, _LOAD_PREFIX, partitions is None),
            )
        )

    def compact(self, table: Table, tolerated_folders: int, only_new: bool) -> None:
        """Compact each partition that has more than `tolerated_folders` load folders into evenly sized files.

        `only_new` excludes previously compacted folders. Loads appended concurrently by another job are preserved.
        """
        folders = self._manifest.folders_of(table.name)
        candidates = [
            folder
            for folder in folders
            if not (only_new and folder.startswith(_COMPACTED_PREFIX))
        ]
        partition_by_folder = {
            folder: partition_of(folder) if table.partitioning else None
            for folder in candidates
        }
        folder_counts = Counter(partition_by_folder.values())
        if folders_to_compact := [
            folder
            for folder, partition in partition_by_folder.items()
            if folder_counts[partition] > tolerated_folders
        ]:
            partition_cols = [table.partitioning.name] if table.partitioning else []
            write = partial(
                self._write,
                table,
                self._read_folders(table, folders_to_compact).hint(
                    "rebalance", *partition_cols
                ),
                _COMPACTED_PREFIX,
            )
            self._swaps.append(
                _FolderReplacement(
                    table, set(folders_to_compact), write, changes_rows=False
                )
            )

    def start_over(self) -> None:
        """Reset the store to this transaction's writes, discarding other tables, applied loads and checkpoints."""
        self._starts_over = True

    def cached(self, rows: DataFrame) -> DataFrame:
        """Persist rows used by several writes until the transaction ends. Lost blocks are recomputed."""
        self._cached.append(rows.persist())
        return rows

    def with_new_ids(self, table: Table, rows: DataFrame) -> DataFrame:
        """Assign each row an `id` that the table has never used.

        The rows are counted first, without reading their columns, so their partitioning must be deterministic. This
        holds for file scans, micro-batches and `cached` rows.
        """
        row_numbers = RowNumbers(rows)
        return row_numbers.assign("id", self.reserve_ids(table, row_numbers.count))

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve `count` consecutive ids exclusively for this job and return the first. A failed job leaves a gap."""

        def reserve(latest_manifest: Manifest) -> Manifest:
            if table.name not in latest_manifest.next_ids:
                stored_df = Snapshot(self.store, latest_manifest).read(table)
                max_id = (
                    stored_df.agg(F.max("id")).first()[0]
                    if latest_manifest.folders_of(table.name)
                    else None
                )
                latest_manifest.next_ids[table.name] = (max_id or 0) + 1
            latest_manifest.next_ids[table.name] += count
            return latest_manifest

        return (
            self.store.manifests.publish(reserve).next_ids[table.name] - count
            if count
            else 0
        )

    def run(self, apply_changes: Callable[["Transaction"], object]) -> None:
        """Call `apply_changes` to stage the writes, execute them, and publish the new manifest."""
        try:
            apply_changes(self)
            written_folders = run_concurrently(
                self.store.spark, [replacement.write for replacement in self._swaps]
            )
            if written_folders or any(load != self.load for load in self._loads):
                version = self.store.manifests.publish(
                    partial(self._record, written_folders)
                ).version
                table_names = ", ".join(
                    sorted({replacement.table.name for replacement in self._swaps})
                )
                logger.info(
                    "Committed version %d of %s: %s",
                    version,
                    self.store.root,
                    table_names,
                )
        finally:
            for df in reversed(self._cached):
                df.unpersist()

    def _write(
        self,
        table: Table,
        rows: DataFrame | None,
        prefix: str,
        is_full_overwrite: bool = False,
    ) -> list[str]:
        partitioning = table.partitioning
        folder = prefix + uuid.uuid4().hex
        if rows is None:
            return []
        if partitioning:
            rows = table.shaped(
                rows.withColumn(partitioning.name, partitioning.value()),
                partitioning.name,
            )
            # A full overwrite spans all date partitions; without a rebalance, every task would write a file to each.
            needs_rebalance = partitioning.is_fine or (
                is_full_overwrite and partitioning.type == "date"
            )
            return self._write_partitions(
                table,
                rows.hint("rebalance", partitioning.name) if needs_rebalance else rows,
                folder,
            )
        table.shaped(rows).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            self._path(table.name, folder)
        )
        return [folder]

    def _write_partitions(
        self, table: Table, rows: DataFrame, folder: str
    ) -> list[str]:
        writer = rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            table.partitioning.name
        )
        writer.parquet(self._path(table.name, folder))
        partition_folders = self.store.files.subfolders(f"{table.name}/{folder}")
        return [
            f"{folder}/{subfolder}"
            for subfolder in partition_folders
            if partition_of(subfolder) != _NULL_PARTITION
        ]

    def _record(
        self, written_folders: list[list[str]], latest_manifest: Manifest
    ) -> Manifest:
        if self._conflicts_with(latest_manifest):
            raise ConcurrentModificationError(
                f"Another job changed {self.store.root} in the meantime."
            )
        if self._starts_over:
            latest_manifest = Manifest(
                latest_manifest.version, latest_manifest.generation + 1
            )
        for replacement, added_folders in zip(self._swaps, written_folders):
            latest_manifest.swap(replacement.table, replacement.dropped, added_folders)
            if replacement.changes_rows:
                latest_manifest.writers[replacement.table.name] = (
                    self.load.source if self.load else None
                )
        # Reset the id counter of fully overwritten tables, since the new rows may have their own ids.
        for table_name in self._replaced_whole:
            latest_manifest.next_ids.pop(table_name, None)
        latest_manifest.loads.update(self._loads)
        return latest_manifest

    def _conflicts_with(self, latest_manifest: Manifest) -> bool:
        base_manifest = self._manifest
        return (
            latest_manifest.generation != base_manifest.generation
            or any(
                latest_manifest.loads.get(source) != base_manifest.loads.get(source)
                for source, _ in self._loads
            )
            or any(
                latest_manifest.folders_of(*dependency)
                != base_manifest.folders_of(*dependency)
                for dependency in self._relied_on
            )
            or any(
                not replacement.dropped.issubset(
                    latest_manifest.folders_of(replacement.table.name)
                )
                for replacement in self._swaps
            )
        )
