"""Tests for user sessionization: shuffle volume, day boundaries, duplicates and nulls."""

import pytest

from fleetpulse.operators.activity import user_sessions
from fleetpulse.tables import LOG_ENTRIES
from tests.builders import at, entry, frame
from tests.comparison import assert_same_rows, rows, shuffle_row_counts


def build_sessions(spark, entries, **options):
    return user_sessions(frame(spark, LOG_ENTRIES, entries).coalesce(2), **options)


def test_single_day_session_is_one_row_in_final_shuffle(spark):
    entries = [
        entry(component=component, time=at(days=day, hours=12), user_id=7)
        for day in range(3)
        for component in "abcde"
    ]
    assert shuffle_row_counts(build_sessions(spark, entries))[0] == 3


def test_high_volume_user_is_pre_aggregated_before_first_shuffle(spark):
    entries = [entry(time=at(second), user_id=7) for second in range(1800)]
    assert max(shuffle_row_counts(build_sessions(spark, entries))) <= 2


@pytest.mark.parametrize("gap", [1800, 1000, 100_000])
@pytest.mark.parametrize("offset", [0, -0.000001])
def test_session_spans_midnight_at_exact_gap_and_counts_distinct_components(
    spark, gap, offset
):
    times = [at(offset + step * gap) for step in range(-3, 4)]
    next_session_start = at(offset + 4 * gap + 0.000001)
    entries = [
        entry(component=component, time=time, user_id=7)
        for component, time in zip("abcdeba", times)
    ]
    entries.append(entry("ERROR", "a", time=next_session_start, user_id=7))
    expected = [
        (7, times[0], times[-1], 7, 0, 5, False),
        (7, next_session_start, next_session_start, 1, 1, 1, True),
    ]
    assert_same_rows(rows(build_sessions(spark, entries, gap=gap)), expected)


@pytest.mark.parametrize("time", [at(), at(hours=12), None])
def test_counts_include_duplicate_entries_and_ignore_nulls(spark, time):
    entries = [
        *[entry("ERROR", "a", time=time, user_id=1, id=5)] * 2,
        entry("INFO", "b", time=time, user_id=1, id=5),
        entry("ERROR", "b", time=time, user_id=2, id=5),
        entry("INFO", None, time=time, user_id=2, id=6),
        entry("ERROR", "a", time=time, user_id=2, id=None),
        entry(None, None, time=time, user_id=3),
        entry(time=at(days=2), user_id=3),
        entry(time=time),
    ]
    expected = [
        (1, time, time, 3, 2, 2, True),
        (2, time, time, 3, 2, 2, False),
        (3, time, time, 1, None, 0, None),
        (3, at(days=2), at(days=2), 1, 0, 1, False),
    ]
    assert_same_rows(rows(build_sessions(spark, entries)), expected)
    assert rows(build_sessions(spark, [])) == []
