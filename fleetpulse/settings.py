"""Deployment configuration. All thresholds are exclusive: a value equal to a threshold does not trigger it."""

from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

DEFAULT_PREFIX = "app"
DEFAULT_RETENTION_DAYS = 7


@dataclass(frozen=True)
class DetectionRules:
    """Thresholds for the four detection rules that produce findings from log entries."""

    error_percent_medium: int = 10
    error_percent_high: int = 20
    timeouts_critical: int = 5
    slow_ms: int = 3000
    auth_failures: int = 5


class ThresholdLevels(NamedTuple):
    warning: int
    critical: int


@dataclass(frozen=True)
class Thresholds:
    """Warning and critical usage thresholds for each host resource, in percent."""

    cpu_warning: int = 70
    cpu_critical: int = 90
    memory_warning: int = 75
    memory_critical: int = 90
    disk_warning: int = 80
    disk_critical: int = 95

    def levels(self, resource: str) -> ThresholdLevels:
        """Return the warning and critical thresholds for `cpu`, `memory` or `disk`."""
        return ThresholdLevels(
            getattr(self, f"{resource}_warning"), getattr(self, f"{resource}_critical")
        )


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as `user` and `password`, and the maximum `connections` per table."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_mapping(cls, config: dict) -> "Database":
        """Build from a JDBC `url`, or a PostgreSQL `host`, `port` and `name`. Extra keys become JDBC properties."""
        properties = {key: str(value) for key, value in config.items()}
        connections = int(properties.pop("connections", cls.connections))
        if "url" in properties:
            return cls(properties.pop("url"), properties, connections)
        host = properties.pop("host")
        port = properties.pop("port", "5432")
        name = properties.pop("name")
        return cls(f"jdbc:postgresql://{host}:{port}/{name}", properties, connections)


@dataclass(frozen=True)
class Settings:
    """Settings that the CLI loads from its configuration file."""

    log_directory: str | None = None
    log_file_prefix: str = DEFAULT_PREFIX
    retention_days: int = DEFAULT_RETENTION_DAYS
    rules: DetectionRules = DetectionRules()
    thresholds: Thresholds = Thresholds()
    database: Database | None = None

    @classmethod
    def from_yaml(cls, path: str) -> "Settings":
        """Load the optional `logging`, `rules`, `thresholds` and `database` sections. Requires PyYAML."""
        import yaml

        sections = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        return cls(
            **(sections.get("logging") or {}),
            rules=DetectionRules(**(sections.get("rules") or {})),
            thresholds=Thresholds(**(sections.get("thresholds") or {})),
            database=(
                Database.from_mapping(sections["database"])
                if sections.get("database")
                else None
            ),
        )
