import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetpulse.functions import messages
from fleetpulse.operators.feed_quality import (
    summarize_line_lateness,
    assemble_multiline_events,
)
from fleetpulse.operators.parsing import classify_lines, parse_logs, rejected_lines
from fleetpulse.tables import LOG_LINES
from tests.builders import at, frame, line, format_log_line
from tests.comparison import column, collect_records, rows


def create_lines_df(spark, *texts):
    return frame(
        spark, LOG_LINES, [line(text, line_no) for line_no, text in enumerate(texts, 1)]
    )


def test_parses_line_into_typed_entry(spark):
    [parsed] = collect_records(
        parse_logs(
            create_lines_df(
                spark,
                "\t2024-01-31 00:00:07 WARN  [Queue     ] Took 3120ms user_id=7\r",
            )
        )
    )
    assert list(parsed.values())[4:] == [
        at(7),
        "WARN",
        "Queue",
        "Took 3120ms user_id=7",
        3120,
        "312",
        7,
    ]


def test_component_padding_is_preserved_when_trimming_is_disabled(spark):
    assert column(
        parse_logs(create_lines_df(spark, format_log_line()), trim_component=False),
        "component",
    ) == ["API       "]


@pytest.mark.parametrize(
    ("extract", "cases"),
    [
        (
            messages.extract_response_time,
            {"1.5ms": 5, "0ms": 0, "12 ms": None, "7ms, 9ms": 7, "99999999999ms": None},
        ),
        (
            messages.extract_user_id,
            {"user_id=7": 7, "user_id:7": 7, "user_id= 7": None, "/users/7": None},
        ),
        (
            messages.extract_error_code,
            {"took 1313ms then 404": "131", "503 sent": "503", "12 or 34": None},
        ),
        (
            lambda text: messages.extract_error_code(text, strict=True),
            {"got 404": None, "404ms": None, "503": "503"},
        ),
        (
            messages.endpoint,
            {
                "GET /v1/baskets/17/lines?page=2": "/v1/baskets/#/lines",
                "/1/2": "/#/#",
                "a/b": None,
            },
        ),
        (
            messages.statement_shape,
            {
                "Slow: SELECT  a FROM t2 WHERE b = 'x: 1' ": "select a from t? where b = ?"
            },
        ),
    ],
)
def test_extracts_fields_from_messages(spark, extract, cases):
    assert (
        dict(rows(create_lines_df(spark, *cases).select("line", extract(col("line")))))
        == cases
    )


def test_malformed_lines_are_rejected_individually_with_first_matching_reason(spark):
    # These lines are intentionally malformed.
    expected_reasons = {
        "": "no_match",
        "    at frame.call(line 7)": "no_match",
        "2024-01-31 00:00:00 INFO  [API]  ": "no_match",
        f"stdout| {format_log_line()}": "no_match",
        "2024-02-30 00:00:00 INFO  [API] 99999999999ms": "bad_timestamp",
        "2024-01-31 24:00:00 INFO  [API] Done": "bad_timestamp",
        "2024-01-31 23:59:60 INFO  [API] Done": "bad_timestamp",
        "0000-01-31 00:00:00 INFO  [API] Done": "bad_timestamp",
        format_log_line("ELEVENCHARS", message="user_id=2147483648"): "out_of_range",
        format_log_line("ELEVENCHARS"): "too_long",
        format_log_line(component="x" * 51): "too_long",
    }
    lines_df = create_lines_df(
        spark, format_log_line(), *expected_reasons, format_log_line()
    )
    assert (
        dict(rows(rejected_lines(lines_df).select("line", "reject_reason")))
        == expected_reasons
    )
    assert parse_logs(lines_df).count() == 2


def test_very_long_lines_are_parsed_in_linear_time_without_truncation(spark):
    # These runs of digits and spaces would take hours to match with a regex prone to backtracking.
    message = f"{'1' * 300_000}{' ' * 300_000}items took 9ms"
    lines_df = create_lines_df(
        spark,
        format_log_line(message=message),
        f"2024-01-31 00:00:00 INFO [a{' ' * 300_000}b",
    )
    assert rows(parse_logs(lines_df).select("message", "response_time")) == [
        (message, 9)
    ]


_FRAGMENTS = st.sampled_from(
    [" ", "\t", " ", "[", "]", "INFO", "ms", "user_id=", "9" * 6, "2024-01-31 00:00:00"]
)
_TEXTS = st.lists(_FRAGMENTS | st.text(max_size=3), max_size=8).map("".join)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        _TEXTS | _TEXTS.map(lambda text: format_log_line(message=text)),
        min_size=30,
        max_size=60,
    )
)
def test_every_line_is_either_parsed_or_rejected(spark, texts):
    classified = collect_records(classify_lines(create_lines_df(spark, *texts)))
    assert [row["line"] for row in classified] == texts
    assert all(
        row["reject_reason"] or (row["log_timestamp"] and row["message"] in row["line"])
        for row in classified
    )


def test_stack_trace_is_assembled_across_chunks_but_not_across_files(spark):
    lines = [
        line("  at orphan", 1),
        line(format_log_line("ERROR"), 2),
        line("  at first", 3),
        line("  at first", 3),
        line("\tat second ", 100_000),
        line("", 100_001),
        line("  at after a blank", 100_002),
        line("  at another file", 100_003, file_name="app_2.log"),
    ]
    events_df = assemble_multiline_events(frame(spark, LOG_LINES, lines))
    assert rows(events_df.select("line_no", "trace_lines", "trace")) == [
        (2, 2, "at first\nat second")
    ]


def test_lateness_is_measured_against_all_preceding_lines(spark):
    lines = [
        line(format_log_line(time=at(-10)), 1),
        line("junk", 50_000),
        line(format_log_line(time=at(-121)), 100_000),
    ]
    assert rows(summarize_line_lateness(frame(spark, LOG_LINES, lines))) == [
        (1, "app_1.log", 3, 2, 1, 111, 1, 121)
    ]
