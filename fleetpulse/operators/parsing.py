"""Parse raw log lines into typed entries.

Example line: `2024-01-31 09:15:02 WARN  [Queue     ] Call finished in 3120ms`. The functions here take any DataFrame,
batch or streaming, with a `line` column, and pass its other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    regexp_replace,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

from fleetpulse.functions import messages
from fleetpulse.functions.clock import parse_utc
from fleetpulse.operators.validation import filter_accepted, rejected
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.settings import DEFAULT_PREFIX
from fleetpulse.sources.log_layout import LOG_SUFFIX
from fleetpulse.tables import LOG_ENTRIES, max_length

_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_LENGTH = 19
_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"

# Matches a timestamp, level, bracketed component and message, with arbitrary whitespace between and around them.
_ENTRY_PATTERN = (
    rf"(?s)^{_SPACE}*+(?<time>{_TIMESTAMP_PATTERN}){_SPACE}++(?<level>[\w\p{{L}}\p{{N}}]++){_SPACE}++"
    rf"\[(?!\])(?<padded>{_SPACE}*+(?<trimmed>[^\]]*[^\]{_SPACE}])?{_SPACE}*+)\]{_SPACE}++"
    rf"(?<message>.*{_NOT_SPACE}){_SPACE}*+"
)
# Fast path: nearly every line has this prefix, with ASCII spaces only, and can be split without further regex matching.
_NORMALIZED_PREFIX_PATTERN = rf"^{_TIMESTAMP_PATTERN} \w+ +\[[\w.-]+ *\] [!-~]"


def is_application_log(prefix: str = DEFAULT_PREFIX) -> Column:
    """Check whether `file_name` is an application log, rather than an audit log or a rotated copy."""
    return col("file_name").startswith(prefix) & col("file_name").endswith(LOG_SUFFIX)


def matches_entry_format(line: Column) -> Column:
    """Check whether the line matches the four-field entry format, without validating the values."""
    return line.rlike(_ENTRY_PATTERN)


def classify_lines(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Add the parsed entry columns and `reject_reason`, which is null for valid lines.

    The reasons, in order of precedence, are `no_match`, `bad_timestamp` (well-formed but not a valid date or time),
    `out_of_range` (response time or user id overflows 32 bits) and `too_long` (level or component).
    """
    message = col("message")
    entries = (
        lines.withColumn("_tidy", _normalize_line(col("line"), trim_component))
        .withColumns(_parse_line_fields(col("_tidy"), trim_component))
        .withColumns(
            {
                "_millis": messages.response_time_digits(message),
                "_user": messages.user_id_digits(message),
            }
        )
        .withColumns(
            {
                "response_time": col("_millis").try_cast("int"),
                "error_code": messages.extract_error_code(message),
                "user_id": col("_user").try_cast("int").cast("bigint"),
            }
        )
    )
    reason = (
        when(col("_tidy").isNull(), "no_match")
        .when(col("log_timestamp").isNull(), "bad_timestamp")
        .when(
            _is_overflow("_millis", "response_time") | _is_overflow("_user", "user_id"),
            "out_of_range",
        )
        .when(
            _exceeds_max_length("log_level") | _exceeds_max_length("component"),
            "too_long",
        )
    )
    return entries.withColumn("reject_reason", pushdown_barrier(reason)).drop(
        "_tidy", "_millis", "_user"
    )


def parse_logs(lines: DataFrame, trim_component: bool = True) -> DataFrame:
    """Return one entry per valid line. Loggers pad the component, so rules match it by name only if it is trimmed."""
    return filter_accepted(classify_lines(lines, trim_component)).drop("line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `parse_logs` drops, each with its `reject_reason`."""
    return rejected(classify_lines(lines)).select(*lines.columns, "reject_reason")


def _normalize_line(line: Column, trim_component: bool) -> Column:
    """Trim the line and normalize field separators to ASCII spaces. Return null if it does not match the format."""
    is_normalized = line.rlike(_NORMALIZED_PREFIX_PATTERN) & _skip_bytes(
        line, octet_length(line) - 1
    ).between("!", "~")
    component_group = "${trimmed}" if trim_component else "${padded}"
    normalized = regexp_replace(
        line, _ENTRY_PATTERN, "${time} ${level} [" + component_group + "] ${message}"
    )
    return when(is_normalized, line).when(matches_entry_format(line), normalized)


def _parse_line_fields(
    normalized_line: Column, trim_component: bool
) -> dict[str, Column]:
    header = substring_index(normalized_line, "]", 1)
    time_and_level = substring_index(normalized_line, "[", 1)
    component = _skip_bytes(header, octet_length(time_and_level) + len("["))
    return {
        "log_timestamp": parse_utc(substring(time_and_level, 1, _TIMESTAMP_LENGTH)),
        "log_level": trim(_skip_bytes(time_and_level, lit(_TIMESTAMP_LENGTH))),
        "component": trim(component) if trim_component else component,
        "message": _skip_bytes(normalized_line, octet_length(header) + len("] ")),
    }


def _skip_bytes(text: Column, num_bytes: Column) -> Column:
    """Drop the first `num_bytes` bytes. Slicing by character would scan the whole string to count characters."""
    return substr(text.cast("binary"), num_bytes + 1).cast("string")


def _is_overflow(raw_col: str, parsed_col: str) -> Column:
    return col(raw_col).isNotNull() & col(parsed_col).isNull()


def _exceeds_max_length(column: str) -> Column:
    return length(column) > max_length(LOG_ENTRIES, column)
