"""Path conventions for identifying application log files under a log root and mapping them to hosts."""

import re

LOG_SUFFIX = ".log"

# Host directories are named `17`, `host-17` or `host_id=17`. Files directly under the root (a single-host layout)
# are assigned DEFAULT_HOST_ID.
HOST_FOLDER_PATTERN = r"(?:host-|host_id=)?(-?[0-9]+)"
DEFAULT_HOST_ID = 0


def parse_host_id(relative_path: str, prefix: str) -> int | None:
    """Return the host ID for a path relative to the log root, or None if the file is not an application log."""
    folder, _, file_name = relative_path.rpartition("/")
    if not (file_name.startswith(prefix) and file_name.endswith(LOG_SUFFIX)):
        return None
    if not folder:
        return DEFAULT_HOST_ID
    match = re.fullmatch(HOST_FOLDER_PATTERN, folder)
    return int(match[1]) if match else None
