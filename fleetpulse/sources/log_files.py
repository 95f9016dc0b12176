"""Scan host logs: one directory per host under a common root, containing UTF-8 files named `<prefix>*.log`.

A root that is missing or has no matching files yields an empty DataFrame. Spark's text reader splits lines on LF, CRLF
or a bare CR, and strips a leading byte-order mark from each file.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, url_decode, when

from fleetpulse.functions.messages import extract_first_match
from fleetpulse.session import configure_file_io
from fleetpulse.settings import DEFAULT_PREFIX
from fleetpulse.sources.log_layout import (
    HOST_FOLDER_PATTERN,
    LOG_SUFFIX,
    DEFAULT_HOST_ID,
)
from fleetpulse.sources.log_tail import GrowingLogs
from fleetpulse.sources.shared_folder import SharedFolder, escape_glob

_SCHEME_AND_AUTHORITY_PATTERN = r"^[^/]*:(?://[^/]*)?+"


def log_scan(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return `host_id`, `file_name` and `line` for every application log line, including blank and malformed ones."""
    configure_file_io(spark)
    folder = SharedFolder(spark, str(root))
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"{escape_glob(prefix)}*{LOG_SUFFIX}"
    )
    return _filter_host_files(
        reader.text([escape_glob(folder.root)] if folder.exists() else []), folder.root
    )


def latest_log_scan(
    spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Like `log_scan`, for each host's latest file. Executors list the directories; one path per host is collected."""
    configure_file_io(spark)
    latest, root = (
        GrowingLogs(spark, root, prefix).newest(),
        SharedFolder(spark, str(root)).root,
    )
    return _filter_host_files(
        spark.read.text(
            [escape_glob(f"{root}/{file.path}") for file in latest.collect()]
        ),
        root,
    )


def _filter_host_files(df: DataFrame, root: str) -> DataFrame:
    """Keep lines from files directly under the root or a host directory. Spark prunes all other files unopened."""
    depth = re.sub(_SCHEME_AND_AUTHORITY_PATTERN, "", root).rstrip("/").count("/")
    path_pattern = f"{_SCHEME_AND_AUTHORITY_PATTERN}(?:/[^/]++){{{depth}}}/(?:{HOST_FOLDER_PATTERN}/)?[^/]++$"
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    # Spark reports file names URI-encoded.
    decoded_name = when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
    host_id = coalesce(
        extract_first_match(path, path_pattern).cast("bigint"), lit(DEFAULT_HOST_ID)
    )
    return (
        df.filter(path.rlike(path_pattern))
        .select(host_id, decoded_name, "value")
        .toDF("host_id", "file_name", "line")
    )
