"""Field extractors and predicates for log levels and messages. Digit matching and case folding are ASCII-only."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    translate,
    trim,
    when,
)

# Patterns for fields embedded in application log messages. Group 1 of each pattern captures the value.
# The lookbehind limits matching to one attempt per digit sequence, which keeps it linear on very long numbers.
RESPONSE_TIME_PATTERN = r"(\d(?<!\d\d)\d*+)ms"
USER_ID_PATTERN = r"user_id[=:](\d+)"
ERROR_CODE_PATTERN = r"(\d\d\d)"
HTTP_STATUS_PATTERN = r"^([45]\d\d)(?!\w)"
TRANSACTION_ID_PATTERN = r"transaction_id=([A-Za-z0-9]+)"
SOURCE_IP_PATTERN = r"ip=([0-9.]+)"
CALLEE_PATTERN = r"upstream=([^ ]+)"
URL_PATH_PATTERN = r"(?:^| )(/[^ ?]*)"


def extract_first_match(
    text: Column, pattern: str, required_substring: str | None = None
) -> Column:
    """Return group 1 of the first match, or null. Rows without `required_substring` skip the far costlier regex."""
    extracted = regexp_extract(text, pattern, 1)
    # Inside a `when`, Spark would evaluate the argument of `nullif` twice.
    return nullif(
        (
            when(text.contains(required_substring), extracted)
            if required_substring
            else extracted
        ),
        lit(""),
    )


def response_time_digits(message: Column) -> Column:
    return extract_first_match(message, RESPONSE_TIME_PATTERN, "ms")


def user_id_digits(message: Column) -> Column:
    return extract_first_match(message, USER_ID_PATTERN, "user_id")


def extract_response_time(message: Column) -> Column:
    """Extract the first digit sequence directly before `ms` (`1.5ms` gives 5). Null if absent or on 32-bit overflow."""
    return response_time_digits(message).try_cast("int")


def extract_user_id(message: Column) -> Column:
    """Extract the number after `user_id=` or `user_id:`. Null if absent or on 32-bit overflow."""
    return user_id_digits(message).try_cast("int").cast("bigint")


def extract_error_code(message: Column, strict: bool = False) -> Column:
    """Extract the first three consecutive digits in any context or, if `strict`, only a leading 4xx or 5xx status."""
    return extract_first_match(
        message, HTTP_STATUS_PATTERN if strict else ERROR_CODE_PATTERN
    )


def transaction_id(message: Column) -> Column:
    return extract_first_match(message, TRANSACTION_ID_PATTERN, "transaction_id=")


def extract_source_ip(message: Column) -> Column:
    return extract_first_match(message, SOURCE_IP_PATTERN, "ip=")


def callee(message: Column) -> Column:
    """Extract the name of the upstream component being called."""
    return extract_first_match(message, CALLEE_PATTERN, "upstream=")


def endpoint(message: Column) -> Column:
    """Extract the first URL path, dropping the query string and replacing numeric segments with `#`."""
    return regexp_replace(
        extract_first_match(message, URL_PATH_PATTERN, "/"), r"/[0-9]++(?=/|\z)", "/#"
    )


def mask_numbers(message: Column) -> Column:
    return regexp_replace(message, "[0-9]+", "#")


def statement_shape(message: Column) -> Column:
    """Normalize the SQL statement after the first `: `: mask literals with `?`, lowercase and collapse spaces."""
    statement = substr(message, instr(message, ": ") + 2)
    masked = regexp_replace(statement, "'[^']*+'|[0-9]+", "?")
    return trim(
        regexp_replace(
            translate(masked, string.ascii_uppercase, string.ascii_lowercase), " +", " "
        )
    )


def message_contains_any(*keywords: str) -> Column:
    """Return whether the `message` column contains any of the keywords, ignoring case."""
    return col("message").rlike("(?i)" + "|".join(map(re.escape, keywords)))


def is_error() -> Column:
    return col("log_level") == "ERROR"


def is_warning() -> Column:
    return col("log_level") == "WARN"


def has_response_time() -> Column:
    return col("response_time").isNotNull()


def is_database_timeout() -> Column:
    return (
        (col("component") == "Database") & is_error() & message_contains_any("timeout")
    )


def is_auth_failure() -> Column:
    return (
        (col("component") == "Auth")
        & is_error()
        & message_contains_any("failed", "invalid")
    )
