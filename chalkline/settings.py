"""Deployment settings and TOML configuration loading."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

TRANSPORTS = ("files", "kafka")


@dataclass(frozen=True)
class SiteSettings:
    """Site-specific names and thresholds used in report output."""

    evidence_base_url: str = "https://files.example/"
    parent_channel: str = "PARENT"
    survey_app: str = "surveyapp"
    integrated_app: str = "integratedapp"
    geotag_radius_m: float = 200.0
    legacy_evidence_total: bool = False
    extra_place_keys: Sequence[str] = ()
    discover_place_keys: bool = False


@dataclass(frozen=True)
class StreamSettings:
    """Source, sink and micro-batch size settings for streaming jobs.

    Without `trigger_seconds`, a job processes all available data and then stops. `input_topics`
    maps 'observation' and 'survey' to Kafka topics; `output_topics` maps worker names to topics.
    `kafka_options` are passed to the Kafka clients, and `kafka_format` selects the connector.
    """

    source: str = "files"
    source_path: str | None = None
    sink: str = "files"
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    kafka_format: str = "kafka"
    input_topics: Mapping[str, str] = field(default_factory=dict)
    output_topics: Mapping[str, str] = field(default_factory=dict)
    max_files_per_batch: int = 64
    max_messages_per_batch: int = 50_000
    trigger_seconds: float | None = None
    blank_missing: bool = False
    consumer_blanks: bool = False
    retry_early_messages: bool = False

    def __post_init__(self) -> None:
        for transport in (self.source, self.sink):
            if transport not in TRANSPORTS:
                raise ValueError(
                    f"source and sink must be one of {TRANSPORTS}, not {transport!r}"
                )
        if "kafka" in (self.source, self.sink) and not self.kafka_servers:
            raise ValueError("kafka_servers is needed to read from or write to Kafka")
        if min(self.max_files_per_batch, self.max_messages_per_batch) < 1:
            raise ValueError("batch sizes must be at least 1")

    def kafka_client(self) -> dict[str, str]:
        """Return the Kafka connector options shared by readers and writers."""
        client_options = {"bootstrap.servers": self.kafka_servers, **self.kafka_options}
        return {f"kafka.{name}": value for name, value in client_options.items()}


@dataclass(frozen=True)
class Settings:
    """Top-level job settings. Directories may be any URI accessible to Spark."""

    data_dir: str
    output_dir: str
    json_compression: str = "gzip"
    site: SiteSettings = SiteSettings()
    stream: StreamSettings = field(default_factory=StreamSettings)

    def json_options(self) -> dict[str, str]:
        """Return JSON writer options. Records are repetitive, so the fastest gzip level suffices."""
        return {
            "compression": self.json_compression,
            "zlib.compress.level": "BEST_SPEED",
        }

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file. Unknown or missing required keys raise ValueError."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        try:
            site = SiteSettings(**config.pop("site", {}))
            stream = StreamSettings(**config.pop("stream", {}))
            return cls(**config, site=site, stream=stream)
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error
