"""Incrementally read lines appended to log files. Listing, inspection and reads all run on the executors.

Spark's file source reads each file once and misses later appends. Here, a file's position is the offset after its
last complete line, plus a fingerprint of the content up to that offset. A changed fingerprint means the file was
truncated or replaced, regardless of its current size. New bytes are split into ranges, and each line belongs to the
range containing its line feed, so it is emitted exactly once and only when complete.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.plans.running import Series, with_prior_sum
from fleetpulse.session import materialize, register_pickle_by_value
from fleetpulse.settings import DEFAULT_PREFIX
from fleetpulse.sources import log_layout
from fleetpulse.sources.log_layout import parse_host_id
from fleetpulse.sources.shared_folder import SharedFolder

register_pickle_by_value(__name__, log_layout.__name__)

_BYTES_PER_TASK = 32 * 2**20
_BLOCK_BYTES = 4096

_LISTING_SCHEMA = pa.schema(
    {
        "host_id": pa.int64(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_INSPECTION_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("start", pa.int64()),
        ("offset", pa.int64()),
        ("fingerprint", pa.string()),
    ]
)
_LINES_SCHEMA = pa.schema(
    {
        "host_id": pa.int64(),
        "file_name": pa.string(),
        "byte_offset": pa.int64(),
        "place": pa.int64(),
        "line": pa.string(),
        "unread_bytes": pa.int64(),
    }
)


class GrowingLogs:
    """Tails the `<prefix>*.log` files in the host folders under a root directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        self.spark, self._prefix = spark, prefix
        self._root = (
            SharedFolder(spark, str(root))
            .root.removeprefix("file:")
            .replace("s3a://", "s3://", 1)
        )

    def listing(self) -> DataFrame:
        """List `host_id`, `path` (relative to the root), `size` and `modified` for every file, even empty ones."""
        root, prefix = self._root, self._prefix
        folders_df = self.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: _list_root(root), "folder string"
        )
        repartitioned_df = folders_df.repartition(
            self.spark.sparkContext.defaultParallelism, "folder"
        )
        return repartitioned_df.mapInArrow(
            lambda batches: _list_folders(batches, root, prefix),
            from_arrow_schema(_LISTING_SCHEMA),
        )

    def newest(self) -> DataFrame:
        """Return each host's latest file by name. Names contain the date, while copying changes modification times."""
        latest_file = max_by(struct("*"), substring_index("path", "/", -1)).alias(
            "file"
        )
        return self.listing().groupBy("host_id").agg(latest_file).select("file.*")

    def advance(self, listing_df: DataFrame, positions_df: DataFrame) -> DataFrame:
        """Return the new or changed files, each with the `start` offset of its new lines and an updated position.

        A position consists of a file's listing columns, `offset` and `fingerprint`. Files whose size and modification
        time match `positions_df` are not opened.
        """
        root = self._root
        previous_df = positions_df.select("path", struct("*").alias("known"))
        is_unchanged = struct("size", "modified").eqNullSafe(
            struct("known.size", "known.modified")
        )
        changed_df = listing_df.join(previous_df, "path", "left").where(~is_unchanged)
        changed_df = changed_df.select(
            *_LISTING_SCHEMA.names, "known.offset", "known.fingerprint"
        )
        repartitioned_df = changed_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return materialize(
            repartitioned_df.mapInArrow(
                lambda batches: _inspect_files(batches, root),
                from_arrow_schema(_INSPECTION_SCHEMA),
            )
        )

    def lines(
        self,
        changed_files_df: DataFrame,
        new_bytes: int,
        task_bytes: int = _BYTES_PER_TASK,
    ) -> DataFrame:
        """Read the `new_bytes` found by `advance` into `host_id`, `file_name`, `byte_offset` and `line`, split on LF.

        `place` is the line's offset within the new bytes of all files. If a file has since been deleted, truncated or
        replaced, each of its ranges yields one row with a null `line` and the number of `unread_bytes`.
        """
        root = self._root
        ordering = Series([], ["path"], pmod(F.hash("path"), lit(256)))
        ranges_df = (
            with_prior_sum(
                changed_files_df.where("start < offset"),
                "before",
                col("offset") - col("start"),
                ordering,
            )
            .withColumn(
                "first", explode(sequence("start", col("offset") - 1, lit(task_bytes)))
            )
            .withColumn("end", least(col("first") + task_bytes, "offset"))
            .repartition(
                new_bytes // task_bytes + self.spark.sparkContext.defaultParallelism,
                "path",
                "first",
            )
        )
        return ranges_df.mapInArrow(
            lambda batches: _read_ranges(batches, root),
            from_arrow_schema(_LINES_SCHEMA),
        )


def read_complete_lines(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, list[str]]:
    """Return the offsets and text of the lines whose line feed is in the byte range [`start`, `end`)."""
    data = file.read_at(end - start, start)
    if data := data[: data.rfind(b"\n") + 1]:
        range_start = start
        start = _find_line_start(file, start, 0)
        data = file.read_at(range_start - start, start) + data
    line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    return (
        start + np.concatenate(([0], line_ends))[:-1],
        data.decode(errors="replace").split("\n")[:-1],
    )


def _find_line_start(file: pa.NativeFile, offset: int, min_offset: int) -> int:
    """Return the start of the line that contains or begins at `offset`, searching back no further than `min_offset`."""
    while offset > min_offset:
        size = min(offset - min_offset, _BLOCK_BYTES)
        offset -= size
        if (newline_index := file.read_at(size, offset).rfind(b"\n")) >= 0:
            return offset + newline_index + 1
    return min_offset


def _fingerprint(file: pa.NativeFile, offset: int) -> str | None:
    """Hash the first and last blocks before `offset`. Return None if the file is shorter than `offset`."""
    if offset > file.size():
        return None
    size = min(offset, _BLOCK_BYTES)
    return hashlib.sha256(
        file.read_at(size, 0) + file.read_at(size, offset - size)
    ).hexdigest()[:32]


def _list_root(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    children = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    yield pa.record_batch(
        {
            "folder": [
                "",
                *(f"{info.base_name}/" for info in children if not info.is_file),
            ]
        }
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], uri: str, prefix: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            log_files = [
                {
                    "host_id": host_id,
                    "path": folder + info.base_name,
                    "size": info.size,
                    "modified": info.mtime_ns,
                }
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
                )
                if info.is_file
                and (host_id := parse_host_id(folder + info.base_name, prefix))
                is not None
            ]
            yield pa.RecordBatch.from_pylist(log_files, _LISTING_SCHEMA)


def _open_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[dict, pa.NativeFile | None]]:
    """Yield each row with the open file at its `path`, or with None if the file no longer exists."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for row in batch.to_pylist():
            try:
                file = filesystem.open_input_file(f"{root}/{row['path']}")
            except FileNotFoundError:
                yield row, None
            else:
                with file:
                    yield row, file


def _inspect_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_files(batches, uri):
        if file is not None:
            can_resume = (
                row["offset"] is not None
                and _fingerprint(file, row["offset"]) == row["fingerprint"]
            )
            start = row["offset"] if can_resume else 0
            offset = _find_line_start(file, file.size(), start)
            position = {
                "start": start,
                "offset": offset,
                "fingerprint": _fingerprint(file, offset),
            }
            yield pa.RecordBatch.from_pylist([row | position], _INSPECTION_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_files(batches, uri):
        if file is not None and _fingerprint(file, row["offset"]) == row["fingerprint"]:
            (offsets, lines), unread_bytes = (
                read_complete_lines(file, row["first"], row["end"]),
                None,
            )
        else:
            offsets, lines, unread_bytes = (
                np.array([row["first"]]),
                [None],
                row["end"] - row["first"],
            )
        constants = {
            "host_id": row["host_id"],
            "file_name": row["path"].rpartition("/")[2],
            "unread_bytes": unread_bytes,
        }
        columns = {
            name: pa.repeat(value, len(lines)) for name, value in constants.items()
        }
        columns |= {
            "byte_offset": offsets,
            "place": offsets - row["start"] + row["before"],
            "line": lines,
        }
        yield pa.record_batch(columns, schema=_LINES_SCHEMA)
