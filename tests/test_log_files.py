import os
import time
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.jobs.ingest import (
    BACKLOG_FINDINGS,
    FILE_POSITIONS,
    catch_up,
    ingest_log_files,
)
from fleetpulse.sources.log_files import latest_log_scan, log_scan
from fleetpulse.sources.log_tail import GrowingLogs, read_complete_lines
from fleetpulse.streaming.ingest import TAILED_LINES, UNREAD_RANGES, stream_log_tail
from fleetpulse.streaming.log_monitor import monitor_files
from fleetpulse.streaming.runner import drain_streams
from fleetpulse.tables import ISSUES, LOG_ENTRIES, REJECTED_LINES
from tests.builders import at, format_log_line
from tests.comparison import assert_same_rows, column, rows


@pytest.fixture
def root(tmp_path):
    return tmp_path / "7" / "my logs [é]"


def append(root, path, content):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    with open(root / path, "ab") as file:
        file.write(content.encode() if isinstance(content, str) else content)


def test_scan_reads_only_app_logs_directly_under_root_or_host_dirs(spark, root):
    append(root, "host-1/app_1.log", "same\r\nsame\n\nlone\rlast")
    append(root, "host_id=2/app a+b%20{1}.log", "é\n")
    append(root, "app_1.log", "lone machine\n")
    misnamed = ["1/App_1.log", "1/app_1.log.1", "1/audit.log"]
    misplaced = ["1/old/app_1.log", "1/app.log/app.log", "tmp/app_1.log"]
    for ignored_path in misnamed + misplaced:
        append(root, ignored_path, "stray\n")
    expected = [(1, "app_1.log", text) for text in ("same", "same", "", "lone", "last")]
    expected += [(2, "app a+b%20{1}.log", "é"), (0, "app_1.log", "lone machine")]
    assert_same_rows(rows(log_scan(spark, str(root))), expected)
    assert column(log_scan(spark, str(root), prefix="audit"), "line") == ["stray"]


def test_root_dir_name_is_not_parsed_as_host_id(spark, tmp_path):
    append(tmp_path / "7", "app_1.log", "lone machine\n")
    append(tmp_path / "7", "7/app_1.log", "host seven\n")
    lines_df = log_scan(spark, str(tmp_path / "7")).select("host_id", "line")
    assert sorted(rows(lines_df)) == [(0, "lone machine"), (7, "host seven")]


@pytest.mark.parametrize("scan", [log_scan, latest_log_scan])
def test_missing_or_empty_dir_returns_no_lines(spark, root, scan):
    assert rows(scan(spark, str(root))) == []
    (root / "host-1").mkdir(parents=True)
    assert rows(scan(spark, str(root))) == []
    assert scan(spark, str(root)).columns == ["host_id", "file_name", "line"]


def test_latest_file_is_selected_by_name_even_if_empty(spark, root):
    files = {
        "1/app_9.log": "new\n",
        "1/app_10.log": "old\n",
        "2/app_1.log": "old\n",
        "2/app_2.log": "",
    }
    for path, text in files.items():
        append(root, path, text)
    os.utime(root / "1/app_9.log", (0, 0))
    lines_df = latest_log_scan(spark, str(root))
    assert rows(lines_df) == [(1, "app_9.log", "new")]
    assert sorted(path.rpartition("/")[2] for path in lines_df.inputFiles()) == [
        "app_2.log",
        "app_9.log",
    ]


def test_ingest_loads_each_file_once_and_keeps_duplicate_lines(store, root):
    ingest_log_files(store, str(root), at())
    append(root, "1/app_1.log", f"{format_log_line()}\n{format_log_line()}\njunk\n")
    ingest_log_files(store, str(root), at(1))
    append(root, "2/app_1.log", f"{format_log_line()}\n")
    ingest_log_files(store, str(root), at(2))
    ingest_log_files(store, str(root), at(3))
    entries_df = store.read(LOG_ENTRIES).orderBy("id")
    assert rows(entries_df.select("host_id", "created_at")) == [
        (1, at(1)),
        (1, at(1)),
        (2, at(2)),
    ]
    assert len(set(column(entries_df, "id"))) == 3
    assert rows(store.read(REJECTED_LINES)) == [
        (1, "app_1.log", None, "junk", "no_match")
    ]
    assert store.spark.read.parquet(f"{store.root}/log_entries").count() == 3


def test_ingest_splits_on_carriage_returns_and_assigns_unique_ids(store, root):
    append(
        root,
        "1/app_1.log",
        f"{format_log_line()}\r\n{format_log_line()}\r{format_log_line()}\n",
    )
    ingest_log_files(store, str(root), at())
    assert (
        len(set(column(store.read(LOG_ENTRIES), "id"))),
        store.read(REJECTED_LINES).count(),
    ) == (3, 0)


def test_catch_up_evaluates_latest_file_per_host_once(store, root):
    append(root, "1/app_1.log", f"{format_log_line('ERROR', 'Old')}\n")
    append(root, "1/app_2.log", f"{format_log_line('ERROR')}\n" * 2)
    append(
        root,
        "2/app_2.log",
        f"{format_log_line('ERROR')}\n" + f"{format_log_line()}\n" * 5,
    )
    for started_at in (at(), at(60)):
        catch_up(store, str(root), started_at)
    findings_df = (
        store.read(BACKLOG_FINDINGS)
        .orderBy("host_id")
        .select("severity", "batch_entries")
    )
    assert rows(findings_df) == [("HIGH", 2), ("MEDIUM", 6)]
    assert rows(
        store.read(ISSUES).select("severity", "occurrence_count", "last_seen")
    ) == [("MEDIUM", 3, at())]
    assert store.read(LOG_ENTRIES).count() == 8


def test_tail_handles_partial_lines_rotation_and_restarts(store, root):
    def read_tailed_lines():
        return sorted(
            rows(store.read(TAILED_LINES).select("file_name", "byte_offset", "line"))
        )

    query = stream_log_tail(str(root), store, poll_seconds=0)
    try:
        append(root, "1/app_1.log", b"one\r\nhalf \xc3")
        while query.isActive and not read_tailed_lines():
            time.sleep(0.2)
    finally:
        query.stop()
    assert read_tailed_lines() == [("app_1.log", 0, "one\r")]
    append(root, "1/app_2.log", "rotated\n\n")
    append(root, "1/app_1.log", b"\xa9 done\nunfinished")
    for _ in range(2):
        drain_streams(stream_log_tail(str(root), store))
    first_file_lines = [("app_1.log", 0, "one\r"), ("app_1.log", 5, "half é done")]
    assert read_tailed_lines() == [
        *first_file_lines,
        ("app_2.log", 0, "rotated"),
        ("app_2.log", 8, ""),
    ]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("aé𝒳\r ", max_size=6) | st.just("x" * 9000), max_size=8),
    cuts=st.lists(st.floats(0, 1), max_size=8),
)
def test_lines_are_independent_of_byte_range_boundaries(texts, cuts):
    content = "".join(f"{text}\n" for text in texts).encode()
    boundaries = [0, *sorted(int(cut * len(content)) for cut in cuts), len(content)]
    actual = [
        line
        for byte_range in pairwise(boundaries)
        for line in zip(*read_complete_lines(pa.BufferReader(content), *byte_range))
    ]
    offsets = [
        sum(len(text.encode()) + 1 for text in texts[:i]) for i in range(len(texts))
    ]
    assert actual == list(zip(offsets, texts))


def test_large_file_is_split_across_tasks_with_unique_line_positions(
    spark, store, root
):
    texts = [f"line {i}" * (i % 40) for i in range(300)]
    for path in ("1/app.log", "2/app.log"):
        append(root, path, "".join(f"{text}\n" for text in texts))
    tailer = GrowingLogs(spark, str(root))
    lines_df = tailer.lines(
        tailer.advance(tailer.listing(), store.read(FILE_POSITIONS)), 1, task_bytes=200
    )
    actual = rows(
        lines_df.selectExpr(
            "host_id", "byte_offset", "line", "place", "spark_partition_id()"
        )
    )
    assert [row[2] for row in sorted(actual)] == texts * 2
    assert (
        len({row[3] for row in actual}) == 600
        and len({row[4] for row in actual if row[0] == 1}) > 1
    )


def load(store, root):
    ingest_log_files(store, str(root), at())


def monitor(store, root):
    drain_streams(monitor_files(str(root), store))


def format_log_lines(*messages):
    return "".join(f"{format_log_line(message=message)}\n" for message in messages)


def read_stored_messages(store):
    assert store.read(REJECTED_LINES).isEmpty()
    return sorted(column(store.read(LOG_ENTRIES), "message"))


def test_partial_line_at_batch_to_stream_handoff_is_stored_intact(store, root):
    text = format_log_lines("First", "Query timeout after 9000ms")
    append(root, "1/app.log", text[:-15])
    catch_up(store, str(root), at())
    append(root, "1/app.log", text[-15:])
    monitor(store, root)
    assert read_stored_messages(store) == ["First", "Query timeout after 9000ms"]


@pytest.mark.parametrize("take", [load, monitor])
def test_lines_are_stored_exactly_once_when_file_grows_or_is_rewritten_shorter_or_longer(
    store, root, take
):
    append(root, "1/app.log", format_log_lines("a"))
    load(store, root)
    for content in (
        format_log_lines("a", "b", "c"),
        format_log_lines("d"),
        format_log_lines("e", "f", "g", "h"),
    ):
        (root / "1/app.log").write_text(content)
        take(store, root)
    assert read_stored_messages(store) == list("abcdefgh")


def test_empty_listing_preserves_file_positions(store, root, tmp_path):
    append(root, "1/app.log", format_log_lines("a"))
    load(store, root)
    load(store, tmp_path / "not mounted")
    append(root, "1/app.log", format_log_lines("b"))
    load(store, root)
    assert read_stored_messages(store) == ["a", "b"]


def test_bytes_truncated_before_read_are_reported(store, root, monkeypatch):
    original_lines = GrowingLogs.lines

    def truncate_and_read(*args):
        (root / "1/app.log").write_text("")
        return original_lines(*args)

    monkeypatch.setattr(GrowingLogs, "lines", truncate_and_read)
    append(root, "1/app.log", "gone\n")
    load(store, root)
    append(root, "1/app.log", "gone\n")
    drain_streams(stream_log_tail(str(root), store))
    assert column(store.read(REJECTED_LINES), "reject_reason") == ["unread_bytes: 5"]
    assert rows(store.read(UNREAD_RANGES)) == [(1, "app.log", 0, 5)]


def test_file_monitor_and_batch_loaders_resume_from_shared_positions(store, root):
    append(root, "1/app_1.log", f"{format_log_line('ERROR')}\n")
    catch_up(store, str(root), at())
    append(root, "1/app_1.log", f"{format_log_line('ERROR')}\n")
    append(root, "1/app_2.log", f"{format_log_line('ERROR')}\njunk\n")
    monitor(store, root)
    load(store, root)
    ids = column(store.read(LOG_ENTRIES), "id")
    assert len(ids) == len(set(ids)) == 3
    assert rows(store.read(ISSUES).select("id", "occurrence_count", "first_seen")) == [
        (1, 3, at())
    ]
    assert column(store.read(REJECTED_LINES), "line") == ["junk"]
